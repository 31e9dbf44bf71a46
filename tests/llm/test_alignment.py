import hashlib
import os
from collections import Counter
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pullcast.llm import jobs
from pullcast.llm.alignment import (
    align_distinct_texts,
    count_links,
    compute_alignment_metrics,
)
from pullcast.llm.token_pairs import (
    DEFAULT_PIECE_MODEL,
    Aligner,
    TokenizerPair,
    load_tokenizer_pair,
)
from tests.llm.texts import documents, sorted_rows, make_edge_case_rows, prose

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
Groups = list[tuple[list[int], list[int]]]


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return load_tokenizer_pair()


@pytest.fixture(scope="module")
def groups_of(library):
    """Return a reference aligner that runs both tokenizers on the full text and splits at shared byte offsets."""
    tokenizer_a = Tokenizer.from_str(library.to_str())
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    )

    def piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> Groups:
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ends = {
            end: count
            for count, end in enumerate(
                accumulate(len(piece_bytes(n)) for n in b_ids), 1
            )
        }
        boundaries = [
            (n, b_ends[end])
            for n, end in enumerate(accumulate(map(len, encoded.tokens)), 1)
            if end in b_ends
        ]
        a_ids = encoded.ids
        return [
            (a_ids[a0:a1], b_ids[b0:b1])
            for (a0, b0), (a1, b1) in zip([(0, 0), *boundaries], boundaries)
        ]

    return align_text


def format_groups(groups: Groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def brute_force_alignment(rows: list[tuple], groups_of) -> tuple[list[tuple], Counter]:
    aligned = [(doc_id, groups_of(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    results = []
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        count_sum = sum(map(counts.get, links))
        results.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                n_best,
                count_sum,
                format_groups(groups),
            )
        )
    return results, counts


def test_chunked_alignment_matches_full_text_alignment(pair, groups_of):
    aligner = Aligner(pair)
    fragments = [
        *"  \n\r\t\x0b\x1c\x85\xa0 　▁.,'s1é日😀\x00",
        "the",
        "'ll",
        "    ",
        "<s>",
        "<|endoftext|>",
    ]

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join) | st.text() | st.none(),
            min_size=1,
            max_size=5,
        )
    )
    def check(texts):
        actual = aligner.align(pa.array(texts, pa.string()))["groups"].to_pylist()
        assert actual == [format_groups(groups_of(text)) for text in texts]

    check()


def test_edge_case_metrics_match_brute_force(spark, pair, groups_of):
    rows = [
        *make_edge_case_rows(),
        (60, "a ▁ b"),
        (61, " "),
        *((100 + i, prose(9)) for i in range(5)),
    ]
    docs = documents(spark, rows)
    aligned, (expected, counts) = align_distinct_texts(
        docs, pair
    ), brute_force_alignment(rows, groups_of)
    assert sorted_rows(
        compute_alignment_metrics(docs, aligned, pair).select(*COLUMNS, "groups")
    ) == sorted_rows(expected)
    assert {
        (a, b): count for a, b, count in count_links(aligned, pair).collect()
    } == counts
    assert (60, 0, 0, 0, 0, 0, 0, "") in expected


def test_links_tied_for_max_count_all_count_as_best(spark, pair):
    # Tokenizer A emits one token per number and B one per digit, so each text links B's final "0" to a different A ID.
    def get_n_best(texts: list[str]) -> list[int]:
        docs = documents(spark, enumerate(texts))
        metrics = compute_alignment_metrics(
            docs, align_distinct_texts(docs, pair), pair
        )
        return [row.n_best for row in metrics.orderBy("doc_id").collect()]

    assert get_n_best(["10", "20"]) == [1, 1]
    assert get_n_best(["10", "20", "20"]) == [0, 1, 1]


def test_duplicate_texts_are_aligned_once_and_joined_without_skew(
    spark, pair, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 100 > 0, 'hello world', string(id)) AS text"
    )
    aligned = align_distinct_texts(docs, pair)
    metrics = compute_alignment_metrics(docs, aligned, pair)
    assert (
        aligned.count() == 301
        and metrics.where("count_sum = 2 * 29700").count() == 29_700
    )
    assert (
        max(size for _, size in metrics.groupBy(spark_partition_id()).count().collect())
        < 8_000
    )


def test_invalid_utf8_yields_no_tokens_and_empty_input_yields_no_rows(spark, pair):
    invalid_utf8_docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    for docs, expected in (
        (invalid_utf8_docs, [(1, 0, 0, 0, 0, 0, 0)]),
        (documents(spark, []), []),
    ):
        assert (
            compute_alignment_metrics(docs, align_distinct_texts(docs, pair), pair)
            .select(COLUMNS)
            .collect()
            == expected
        )


def test_job_matches_brute_force(spark, groups_of, small_folder):
    docs = pd.read_parquet(f"{small_folder}/documents.parquet")
    expected, _ = brute_force_alignment(
        list(zip(docs.doc_id.tolist(), docs.text)), groups_of
    )
    actual = jobs.tokenizer_alignment(spark, small_folder)
    assert actual.dtypes == [
        *((name, "bigint") for name in COLUMNS),
        ("groups_sha256", "string"),
    ]
    expected_hashed = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    ]
    assert sorted_rows(actual) == sorted_rows(expected_hashed)
