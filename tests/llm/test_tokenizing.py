import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from pullcast.errors import InputError
from pullcast.llm import bpe
from pullcast.llm.word_pieces import build_automaton, count_word_pieces, read_pieces
from tests.llm.texts import documents, sorted_rows, make_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *"aAst1.,!' \n\t  \u0085éà\x1f",
    "  ",
    "'re",
    "<|endoftext|>",
    "the",
    "\U0001f600",
]
edge_case_texts = st.lists(
    st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    max_size=20,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.BpeVocabulary:
    return bpe.load_bpe_vocabulary()


def count_greedy_pieces(word: str, pieces: set[str]) -> int:
    count, prefix = 0, ""
    while word:
        match_lengths = [
            length
            for length in range(1, len(word) + 1)
            if prefix + word[:length] in pieces
        ]
        if not match_lengths:
            return 0
        word, count, prefix = word[match_lengths[-1] :], count + 1, "##"
    return count


@settings(deadline=None, database=None)
@given(texts=edge_case_texts)
def test_bpe_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library, texts
):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    vocabulary, library
):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=8) for _ in range(300)]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert vocabulary.decode(pa.array([*id_lists, None, [None, -1]])).to_pylist() == [
        *expected,
        "",
        "",
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_all_rows_round_trip_without_truncation(spark, vocabulary, library, rows):
    result_df = bpe.encode_documents(documents(spark, rows), vocabulary, decode=True)
    result_df = result_df.select("*", bpe.decode_tokens("token_ids", vocabulary))
    encoded = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    expected = [(doc_id, len(ids), ids, text, text) for doc_id, ids, text in encoded]
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_unsupported_tokenizer_or_missing_file_raises_input_error(tmp_path):
    with pytest.raises(InputError, match="a normalizer"):
        bpe.load_bpe_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    with pytest.raises(InputError, match="does not exist"):
        read_pieces(str(tmp_path / "vocab.txt"))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,5}", fullmatch=True), max_size=25),
    st.lists(st.text("ab", max_size=14)),
)
def test_automaton_piece_counts_equal_greedy_longest_match(pieces, words):
    automaton = build_automaton(pieces)
    assert [automaton.pieces_in(word) for word in words] == [
        count_greedy_pieces(word, pieces) for word in words
    ]


def test_failure_link_pops_multiple_pieces(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = build_automaton(read_pieces(str(tmp_path / "vocab.txt")))
    (counts,) = automaton.count(pa.array(["abcdz abcdx, abcd"])).to_pylist()
    assert counts == {"n_tokens": 7, "n_words": 4, "n_unknown": 2}


def test_word_piece_counts_match_reference_tokenizer(spark):
    pieces = read_pieces()
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(["[UNK]", *pieces])}
    reference_tokenizer = Tokenizer(WordPiece(piece_ids, max_input_chars_per_word=1000))
    reference_tokenizer.pre_tokenizer = BertPreTokenizer()
    # The reference tokenizer takes cubic time in word length, so truncate the longest word.
    rows = [
        (doc_id, text and text.replace("x" * 30_000, "x" * 300))
        for doc_id, text in make_edge_case_rows()
    ]
    encoded = [
        (doc_id, reference_tokenizer.encode(text or "")) for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(encoding), len(set(encoding.word_ids)), encoding.ids.count(0))
        for doc_id, encoding in encoded
    ]
    assert sorted_rows(
        count_word_pieces(documents(spark, rows), build_automaton(pieces))
    ) == sorted_rows(expected)


def test_count_word_pieces_handles_very_long_word_and_empty_input(spark):
    docs, automaton = documents(spark, [(1, "a" * 1_000_001)]), build_automaton(
        ["a", "##aa", "##" + "a" * 99 + "b"]
    )
    assert count_word_pieces(docs, automaton).collect() == [(1, 500_001, 1, 0)]
    assert count_word_pieces(docs.limit(0), automaton).count() == 0
