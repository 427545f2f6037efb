from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, keeps_own_columns, generate_text, table
from tests.support import collect_multiset
from tillhouse.llm.pieces import decode_pieces
from tillhouse.llm.queries import PIECE_MODEL, read_table
from tillhouse.llm.workers import get_tokenizer_path
from tillhouse.runtime.scratch import materialize


def write_data_folder(path, rows, labels):
    pq.write_table(table(rows), path / "documents.parquet")
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), path / "labels.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(0, 80)
    long_text = generate_text(1, 30_000)
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), None, ("a", "b", None)[doc_id % 3])
        for doc_id in range(100, 190)
    ]
    # Synthetic toxic documents; only half of them are labelled.
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 60)} scum idiot")
        for doc_id in range(200, 230)
    ]
    other_rows = [
        (None, "no id"),
        (300, long_text),
        (301, passage),
        (302, f"{passage} {generate_text(2, 90)}"),
    ]
    duplicate_rows = [(310, f"{clean_rows[0][1]} again"), other_rows[2]]
    labels = {
        doc_id: int(doc_id >= 200)
        for doc_id in [*range(9), *range(100, 160), *range(200, 215)]
    }
    data_dir = write_data_folder(
        tmp_path,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *clean_rows,
            *toxic_rows,
            *other_rows,
            *duplicate_rows,
        ],
        labels,
    )

    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw, non_toxic, deduplicated, trimmed, mixed = (
        collect_multiset(df, "doc_id", "text") for df in stage_dfs[:-1]
    )
    assert all(map(keeps_own_columns, stage_dfs[:-1]))
    assert raw == non_toxic + Counter(toxic_rows)
    assert non_toxic == deduplicated + Counter(
        [*duplicate_rows, (1, EDGE_CASE_TEXTS[1]), (2, EDGE_CASE_TEXTS[2])]
    )
    assert (deduplicated - trimmed, trimmed - deduplicated) == (
        {other_rows[3]: 1},
        {(302, f" {generate_text(2, 90)}"): 1},
    )
    assert stage_dfs[3].filter("NOT n_chars <=> length(text)").isEmpty()
    assert (
        mixed.keys() <= trimmed.keys()
        and mixed[clean_rows[0][:2]] == 3
        and (0, None) not in mixed
    )
    assert (
        collect_multiset(decode_pieces(stage_dfs[-1], get_tokenizer_path(PIECE_MODEL)))
        == mixed
    )


def test_resumes_after_interruption_and_recomputes_when_input_changes(
    spark, tmp_path, root, monkeypatch
):
    input_counts = []

    def duplicate_docs(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.union(docs)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", duplicate_docs), ("second", duplicate_docs)],
    )
    data_dir = write_data_folder(tmp_path, [(1, "one")], {1: 0})
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, root)
    assert [corpus_pipeline.run(spark, data_dir, root).count() for _ in range(2)] == [
        4,
        4,
    ] and input_counts == [1, 2, 2]
    write_data_folder(tmp_path, [(1, "one"), (2, "two"), (3, "three")], {1: 0})
    assert corpus_pipeline.run(spark, data_dir, root).count() == 12


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [], {})).count() == 0
