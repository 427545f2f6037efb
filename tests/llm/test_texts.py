import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import WORD_REGEX
from tillhouse.llm.texts import Texts, build_lexicon
from tillhouse.llm.workers import resolve_file_system, slice_batches

TEXT_COLUMN_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x00\x1cé漢", max_size=40), max_size=6
)


@given(TEXT_COLUMN_STRATEGY)
@settings(deadline=None, database=None)
def test_word_splitting_matches_regex_and_hashes_are_consistent(texts):
    column = pa.array(["not in the slice", *texts], pa.string())[1:]
    expected = [WORD_REGEX.findall(text or "") for text in texts]
    text_batch = Texts(column)
    starts, ends, offsets = text_batch.words()
    words = [
        text_batch.data[start:end].tobytes().decode()
        for start, end in zip(starts, ends)
    ]
    assert [words[start:end] for start, end in zip(offsets, offsets[1:])] == expected
    hashes = text_batch.hashes(starts, ends).tolist()
    assert len({*words}) == len({*hashes}) == len({*zip(words, hashes)})
    lexicon, indices, offsets = build_lexicon(column)
    decoded_words = lexicon.take(indices).to_pylist()
    assert [
        list(filter(None, decoded_words[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_hash_depends_on_every_byte_and_position():
    texts = Texts(
        pa.array(
            ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
            + ["a", "a\x00"]
        )
    )
    assert len(np.unique(texts.hashes(texts.bounds[:-1], texts.bounds[1:]))) == 102


def test_slice_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    assert [
        chunk["text"].to_pylist() for chunk in slice_batches([batch], "text", 4)
    ] == [["aa", None, "bb"], ["c" * 9], ["d"]]


@pytest.mark.parametrize(
    "location", ["/data/a b", "file:/data/a b", "file:///data/a b"]
)
def test_resolves_local_paths_and_file_uris(location):
    assert resolve_file_system(location)[1] == "/data/a b"
