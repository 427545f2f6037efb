"""Table definitions: schema, defaults, constraints and storage layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.constraints import (
    broken_rules,
    find_duplicate_keys,
    assert_checks_pass,
)
from tillhouse.operators.frequency import count_distinct_in_block, id_block
from tillhouse.operators.merge import union_all


class SchemaMismatchError(Exception):
    """Raised when a declared column is missing or has the wrong data type."""


@dataclass(frozen=True)
class UniqueConstraint:
    """A unique key on ``columns``, optionally limited to rows matching the SQL condition ``where``."""

    columns: Sequence[str]
    where: str | None = None

    @property
    def name(self) -> str:
        return f"unique {', '.join(self.columns)}" + (
            f" where {self.where}" if self.where else ""
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the duplicate keys, with each key's row count in ``copies``."""
        return find_duplicate_keys(self._concerned(df), self.columns)

    def surplus(self, df: DataFrame) -> DataFrame:
        """Return partial counts, labelled with the constraint ``name``, that sum to the number of excess duplicates."""
        *leading_cols, last_col = self.columns
        if dict(df.dtypes)[last_col] == "bigint":
            blocks = (
                self._concerned(df)
                .dropna(subset=list(self.columns))
                .groupBy(*leading_cols, id_block(last_col))
            )
            counts_df = blocks.agg(
                (count("*") - count_distinct_in_block(last_col)).alias("surplus")
            ).filter("surplus > 0")
        else:
            counts_df = self.violations(df).selectExpr("copies - 1 AS surplus")
        return counts_df.select(lit(self.name).alias("name"), "surplus")

    def _concerned(self, df: DataFrame) -> DataFrame:
        return df.filter(self.where) if self.where else df


@dataclass(frozen=True)
class Partitioning:
    """Defines how a table's files are partitioned into directories.

    ``column`` is a table column or, given a SQL ``expression``, a derived column used only in directory names.
    Every task writes a file to each partition it has rows for. If that would produce many small files,
    apply ``cluster_by_keys`` first.
    """

    column: str
    expression: str | None = None

    @classmethod
    def by_id_range(
        cls, key: str, ids_per_range: int = 2**30, num_partitions: int = 256
    ) -> Partitioning:
        """Partition by ID range, so a batch of recent IDs affects few partitions."""
        return cls("id_range", f"pmod(`{key}` div {ids_per_range}, {num_partitions})")

    @classmethod
    def by_period(cls, timestamp_col: str, days: int) -> Partitioning:
        """Partition into fixed intervals of ``days`` days, aligned to the Unix epoch."""
        return cls(
            "period", f"floor(unix_seconds(`{timestamp_col}`) / {days * 24 * 60 * 60})"
        )

    def with_column(self, df: DataFrame, where: str = "true") -> DataFrame:
        """Add the partition column, set to null for rows that do not match the SQL condition ``where``."""
        return df.withColumn(
            self.column, expr(f"IF({where}, {self.expression or self.column}, NULL)")
        )

    def values(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df`` as strings."""
        values_df = df.selectExpr(
            f"CAST({self.expression or self.column} AS string)"
        ).distinct()
        return {value for (value,) in values_df.collect()}


@dataclass(frozen=True)
class Table:
    """A table definition. Parquet does not enforce constraints, so queries validate them on each write.

    ``columns`` maps names to Spark SQL types, each optionally followed by ``not null``. ``checks`` maps
    names to SQL conditions that must not be false for any row. Each output file is sorted by ``sort_by``.
    """

    name: str
    columns: Mapping[str, str]
    unique: Sequence[UniqueConstraint] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    file_format: str = "parquet"
    sort_by: Sequence[str] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, **kwargs) -> Table:
        """Create a table definition from a DataFrame's schema."""
        return cls(name, dict(df.dtypes), **kwargs)

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, without the ``not null`` constraint."""
        return {
            name: dtype.removesuffix(" not null")
            for name, dtype in self.columns.items()
        }

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    @property
    def row_rules(self) -> dict[str, str]:
        """The row-level not-null and check constraints, as named SQL conditions."""
        required_cols = (
            name for name, dtype in self.columns.items() if dtype.endswith(" not null")
        )
        return {
            **{f"{name} not null": f"`{name}` IS NOT NULL" for name in required_cols},
            **self.checks,
        }

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the table's columns in order, then ``extra_cols``. Omitted columns use their defaults."""
        input_cols = set(df.columns)
        omitted = [name for name in self.columns if name not in input_cols]
        missing = [name for name in omitted if name not in self.defaults]
        if missing:
            raise SchemaMismatchError(
                f"{self.name} needs the columns {', '.join(missing)}"
            )
        filled_df = (
            df.withColumns({name: _literal(self.defaults[name]) for name in omitted})
            if omitted
            else df
        )
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.types.items()
        )
        return filled_df.selectExpr(*cast_exprs, *extra_cols)

    def row(self, spark: SparkSession, **values: object) -> DataFrame:
        """Create a single-row DataFrame from Python values and the table's defaults."""
        literals = {name: _literal(value) for name, value in values.items()}
        return self.conform(spark.range(0, 1, 1, 1).withColumns(literals))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_exprs = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_exprs} LIMIT 0")

    def verify_keys(self, df: DataFrame) -> None:
        """Raise ``ConstraintViolation`` if ``df`` violates a unique constraint."""
        if self.unique:
            duplicate_counts_df = union_all(
                constraint.surplus(df) for constraint in self.unique
            )
            assert_checks_pass(
                dict(duplicate_counts_df.groupBy("name").sum().collect()), self.name
            )

    def verify(self, df: DataFrame) -> None:
        """Raise ``ConstraintViolation`` if ``df`` violates any of the table's constraints."""
        if self.row_rules:
            assert_checks_pass(
                dict(broken_rules(df, self.row_rules).drop("checked").collect()),
                self.name,
            )
        self.verify_keys(df)


def _literal(value: object) -> Column:
    return timestamp_literal(value) if isinstance(value, datetime) else lit(value)
