import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, keeps_own_columns, table
from tests.support import collect_multiset
from tillhouse.llm.stages import fingerprint_files, load_or_compute


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    def write_and_fingerprint(file_name, rows):
        pq.write_table(table(rows), tmp_path / file_name)
        return fingerprint_files(spark.read.parquet(str(tmp_path)))

    fingerprints = [
        write_and_fingerprint("a", []),
        write_and_fingerprint("b", [(1, "one")] * 2),
        write_and_fingerprint("b", [(1, "another")] * 2),
    ]
    assert (
        len({*fingerprints}) == 3
        and fingerprint_files(spark.read.parquet(str(tmp_path))) == fingerprints[-1]
    )


def test_load_or_compute_reuses_only_completed_output(spark, root):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    with pytest.raises(Exception, match="made-up failure"):
        load_or_compute(
            spark,
            root,
            lambda: docs_df.selectExpr(
                "IF(doc_id = 3, raise_error('made-up failure'), 0) AS id"
            ),
        )
    assert keeps_own_columns(load_or_compute(spark, root, lambda: docs_df))
    reloaded_df = load_or_compute(spark, root, lambda: pytest.fail("computed twice"))
    assert collect_multiset(reloaded_df, "doc_id", "text") == collect_multiset(
        docs_df, "doc_id", "text"
    )
