"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from importlib import resources

import duckdb
import pyarrow as pa

WORD_REGEX = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  spaces,\r\nTABS\tand a NUL \x00 ",
    "É é ΟΔΟΣ İ 漢字かな 🙂👍🏽 no break line \x1c\x85 �",
    "▁marks▁ <s> <0x41> <|endoftext|> it's 12345 #*$%&|<>",
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "x" * 5000,
]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id key size rank score shard slot row uri group document kept runs copies target class_id draw limits _metadata"
).split() + ["a.b", "_salt"]


def generate_text(seed, n_words):
    """Generate ``n_words`` random words with occasional line breaks. Different seeds share no phrases."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeiouéhlmnrst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 19 + "\n") for word in words).strip()


def table(rows):
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    ids, texts, languages, sources = (
        zip(*((*row, "en", "web")[:4] for row in rows)) if rows else [()] * 4
    )
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array(["mine"] * len(ids), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame of documents. Like ``table``, it always includes the extra ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(table(list(rows))).repartition(n_partitions)


def collect_by_doc_id(result):
    """Collect a DataFrame's rows as dictionaries, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in result.toArrow().to_pylist()}


def keeps_own_columns(result):
    """Return whether ``result`` has the same columns as ``documents``, with the extra columns' values unchanged."""
    arrow_table = result.toArrow()
    extra_values = {
        value for name in CONFLICTING_COLUMNS for value in arrow_table[name].to_pylist()
    }
    return arrow_table.column_names == table([]).column_names and extra_values <= {
        "mine"
    }


def run_reference_sql(name, **tables):
    """Run a packaged SQL query in DuckDB against the given Arrow tables and return the rows keyed by ``doc_id``."""
    with duckdb.connect() as connection:
        for view_name, arrow_table in tables.items():
            connection.register(view_name, arrow_table)
        arrow_table = connection.sql(
            (resources.files("tillhouse.llm") / "sql" / f"{name}.sql").read_text()
        ).to_arrow_table()
    return {row["doc_id"]: row for row in arrow_table.to_pylist()}
