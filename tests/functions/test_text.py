from pyspark.sql.functions import col

from tests.support import create_df, collect_rows
from tillhouse.functions.text import (
    to_delimited_line,
    normalize_match_key,
    sanitize_field,
)


def test_match_key_trims_only_spaces_and_lowercases_only_ascii(spark):
    cases = {
        "  Ada ": "ada",
        "\tAda": "\tada",
        "ÅSA": "Åsa",
        " ": None,
        "N/A": None,
        None: None,
    }
    df = create_df(spark, [(text,) for text in cases], text="string")
    assert collect_rows(df, normalize_match_key("text", "n/a")) == [
        (key,) for key in cases.values()
    ]


def test_delimited_line_preserves_field_count(spark):
    df = create_df(
        spark, [(None, "a|b\r\nc", 7)], first="string", second="string", third="int"
    )
    line = to_delimited_line(
        [col("first"), sanitize_field("second", "|"), col("third")], "|"
    )
    assert collect_rows(df, line) == [("|a b  c|7",)]
