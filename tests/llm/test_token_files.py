from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_rows
from tillhouse.llm import token_files
from tillhouse.llm.bit_packing import (
    PackedFile,
    PackedWriter,
    required_bit_width,
    pack,
    unpack,
)
from tillhouse.llm.queries import WORD_TOKENIZER, packed_token_ids
from tillhouse.llm.token_files import read_manifest, read_token_files, write_token_files
from tillhouse.llm.workers import get_tokenizer_path


def encode_reference(rows, tokenizer_name):
    """Tokenize each row directly and return its document ID, start offset, token count and token IDs."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    id_lists = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, id_lists), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, id_lists)
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_big_integer_reference(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1)
    packed = pack(ids, bits)
    assert packed == sum(
        int(value) << bits * position for position, value in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [
        required_bit_width(max_id) for max_id in (0, 1, 2, 31_999, 49_407, 65_536)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_packed_file_supports_random_access(tmp_path):
    ids = np.random.default_rng(0).integers(0, 2**13, 10_000).astype(np.uint32)
    path = tmp_path / "ids.tokens"
    writer = PackedWriter(str(path), 13)
    writer.add(pa.array([None, 5]), ids[:4100], np.array([4000, 100]))
    with pytest.raises(ValueError, match="not a finished"):
        PackedFile(str(path))
    writer.add(pa.array([9]), ids[4100:], np.array([5900]))
    writer.finish()
    assert path.stat().st_size < 10_000 * 13 / 8 + 150
    with PackedFile(str(path)) as file:
        assert file.doc_ids.to_pylist() == [None, 5, 9]
        assert file.document(1).tolist() == ids[4000:4100].tolist()
        for start, stop in [
            (0, 0),
            (0, 10_000),
            (4095, 4097),
            (4096, 8192),
            (9999, 10_000),
            (10_000, 10_000),
        ]:
            assert file.tokens(start, stop).tolist() == ids[start:stop].tolist()
        with pytest.raises(IndexError):
            file.tokens(0, 10_001)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_sorted_order(spark, root, name, by_word):
    rows = [(None, "no id"), (-3, "tie a"), (-3, "tie b"), (-3, "tie b")]
    rows += enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000), "z"])
    docs_df = documents(spark, rows[::-1])
    write_token_files(
        docs_df,
        root,
        get_tokenizer_path(name),
        end_id=1,
        by_word=by_word,
        file_tokens=40,
    )
    # Simulate a partial file left by a failed task.
    Path(root, "000000-0000-lost.tokens").write_bytes(b"half a file")
    assert read_manifest(spark, root).count() > 2
    assert collect_rows(
        read_token_files(spark, root).orderBy("start")
    ) == encode_reference(rows, name)


def test_rows_with_same_id_are_written_by_multiple_tasks(spark, root, no_broadcasts):
    rows = [
        (None, text) for text in sorted(generate_text(seed, 12) for seed in range(400))
    ] + [(1, "last")]
    write_token_files(
        documents(spark, rows[::-1]),
        root,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        by_word=True,
    )
    assert (
        max(
            count
            for (count,) in collect_rows(read_manifest(spark, root), "n_documents")
        )
        < 100
    )
    assert collect_rows(
        read_token_files(spark, root).orderBy("start")
    ) == encode_reference(rows, WORD_TOKENIZER)


def test_word_cache_eviction_preserves_output(monkeypatch):
    monkeypatch.setattr(token_files, "_REMEMBERED_BYTES", 3000)
    encoder = token_files._CachingEncoder(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )
    for seed in (1, 2, 1, 3, 4, 1):
        texts = pa.array([generate_text(seed, 40), None])
        assert all(map(np.array_equal, encoder.by_word(texts), encoder.whole(texts)))


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, root):
    with pytest.raises(ValueError, match="independently"):
        write_token_files(
            documents(spark, []),
            root,
            get_tokenizer_path("byte_bpe_50k.json"),
            end_id=1,
            by_word=True,
        )


def test_empty_table(spark, root):
    write_token_files(
        documents(spark, []), root, get_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    assert read_token_files(spark, root).count() == 0


def test_sample_corpus(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected = encode_reference(
        [(row["doc_id"], row["text"]) for row in docs], WORD_TOKENIZER
    )
    actual = sorted(collect_rows(packed_token_ids(spark, sample_dir("sf0.001"))))
    assert actual == [(*row[:3], crc32(np.array(row[3], "<u4"))) for row in expected]
