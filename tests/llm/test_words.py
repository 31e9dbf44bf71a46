import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pullcast.llm.arrays import iter_block_slices, unique_per_segment, sizes_to_offsets
from pullcast.llm.copies import deduplicate_texts
from pullcast.llm.words import Words
from tests.llm.texts import documents, sorted_rows, prose

texts_strategy = st.lists(
    st.none() | st.lists(st.sampled_from([*"ab \n\x0b\x00é", "abcdefgh"])).map("".join)
)


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts):
    expected_words = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(tokens) for tokens in expected_words]
    expected_shingles = [
        tuple(tokens[start : start + 3])
        for tokens in expected_words
        if tokens
        for start in range(max(len(tokens) - 2, 1))
    ]
    for values, hashes in (
        (sum(expected_words, []), words.hashes()),
        (expected_shingles, words.shingles(3)[0]),
    ):
        assert (
            len(set(zip(values, hashes, strict=True)))
            == len(set(values))
            == len(set(hashes))
        )


def test_blocks_are_bounded_but_never_split_a_row():
    assert list(iter_block_slices(np.array([3, 3, 20, 0, 5, 6]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert list(iter_block_slices(np.array([], int))) == []


def test_values_are_deduplicated_within_each_segment():
    actual = unique_per_segment(
        np.array([2, 1, 2, 2, 2, 5]), sizes_to_offsets([3, 0, 3, 0])
    )
    assert [array.tolist() for array in actual] == [
        [1, 2, 2, 5],
        [0, 2, 2, 4, 4],
        [1, 2, 2, 1],
    ]


def test_deduplicate_texts_keeps_one_row_with_lowest_id_per_text(spark):
    text, other_text = prose(1), prose(2)
    docs = documents(
        spark,
        [
            (None, text),
            (3, text),
            (3, text),
            (4, text),
            (4, other_text),
            (5, None),
            (6, ""),
        ],
    )
    deduplicated_df, _ = deduplicate_texts(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (3, text),
        (4, other_text),
        (5, None),
    ]
