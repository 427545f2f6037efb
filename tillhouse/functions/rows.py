"""Row-level expressions for null-safe comparison, validation and JSON serialization."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, struct, to_json, when

# By default, Spark omits null fields from JSON and truncates timestamps to milliseconds.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test null-safe inequality, like SQL ``IS DISTINCT FROM``. The result is never null."""
    return ~left.eqNullSafe(right)


def first_violation(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first failed rule, or null if all pass. A null condition counts as a failure."""
    violations = (
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    return coalesce(*violations, lit(None).cast("string"))


def row_to_json(columns: Iterable[Column | str]) -> Column:
    """Serialize columns to a JSON object that round-trips losslessly through ``row_from_json``."""
    return to_json(struct(*columns), _LOSSLESS_JSON)


def row_from_json(json_col: Column | str, schema: str) -> Column:
    """Parse the output of ``row_to_json`` into a struct."""
    return from_json(json_col, schema, {**_LOSSLESS_JSON, "mode": "FAILFAST"})
