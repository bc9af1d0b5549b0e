"""Property-based tests that check the vectorised helpers against pure Python."""

from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ringwatch.llm.arrays import (
    batch_by_bytes,
    pack_words,
    unpack_bytes,
    rebatch_by_group,
)
from tests.llm.corpora import tokenize_words

TEXTS = st.lists(st.none() | st.text("aB9 \n.,É—\u00a0語\0", max_size=30), max_size=12)


@given(TEXTS)
@settings(deadline=None)
def test_pack_words_extracts_lowercase_alphanumeric_tokens(texts):
    sliced_array = pa.array(["before", *texts], pa.string())[1:]
    expected = [
        "".join(f" {word}" for word in tokenize_words(text)) + " " for text in texts
    ]
    assert [
        text.decode() for text in unpack_bytes(*pack_words(sliced_array)).to_pylist()
    ] == expected


@given(TEXTS, st.integers(1, 60))
@settings(deadline=None)
def test_batch_by_bytes_preserves_texts_and_respects_limit(texts, max_bytes):
    batches = [
        batch.to_pylist()
        for batch in batch_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(
        len(batch) == 1 or len("".join(filter(None, batch)).encode()) <= max_bytes
        for batch in batches
    )


@given(
    st.lists(st.integers(0, 6), max_size=40).map(sorted),
    st.integers(1, 9),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_rebatch_by_group_does_not_split_groups(keys, batch_size, max_bytes):
    table = pa.table(
        {
            "key": pa.array(keys, pa.int64()),
            "text": pa.array(["abc"] * len(keys), pa.string()),
        }
    )
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(
            table.to_batches(batch_size), ["key"], "text", max_bytes
        )
    ]
    assert sum(key_batches, []) == keys
    assert [key for batch in key_batches for key, _ in groupby(batch)] == sorted(
        set(keys)
    )
