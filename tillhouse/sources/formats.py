"""Supported table file formats, with the options needed for a lossless round trip."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass(frozen=True)
class FileFormat:
    """Spark writer and reader options for a file format."""

    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# Escape quotes by doubling them (RFC 4180), and preserve whitespace and line breaks within values.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

FORMATS = {
    "parquet": FileFormat(),
    "csv": FileFormat(
        # Multiline CSV files are not splittable across tasks, so limit the records per file.
        write_options={**_CSV_DIALECT, "maxRecordsPerFile": "2000000"},
        # Nulls are written as empty fields and empty strings as "". The reader would parse both as null
        # unless nullValue is a sentinel that never occurs in the data.
        read_options={
            **_CSV_DIALECT,
            "multiLine": "true",
            "mode": "FAILFAST",
            "nullValue": uuid4().hex,
        },
    ),
    "text": FileFormat(write_options={"lineSep": "\n"}, read_options={"lineSep": "\n"}),
}
