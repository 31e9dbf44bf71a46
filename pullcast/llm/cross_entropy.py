"""Cross-entropy difference (Moore and Lewis 2010): how much closer a text is to a target than to the whole corpus.

Both models are bigram models with a shared vocabulary and the same Dirichlet smoothing (MacKay and Peto 1995):

    p(word | previous) = (count(previous, word) + strength * p(word)) / (count(previous) + strength)

No bigrams are pruned, and no task holds a full model. Each block of texts shuffles its local counts to hash
partitions, and receives the corpus-wide counts for only the words and bigrams it contains.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)

from pullcast.llm.arrays import (
    unique_per_segment,
    list_array,
    sizes_to_offsets,
    segment_sums,
    iter_text_blocks,
)
from pullcast.llm.count_runs import (
    RUN_SCHEMA,
    merge_count_runs,
    encode_count_runs,
    get_partition_order,
    compress_matrix,
    decompress_matrix,
)
from pullcast.llm.tables import materialize
from pullcast.llm.vocabulary import COUNTING_BLOCK_SIZE, Vocabulary, fit_vocabulary
from pullcast.llm.words import Words

MODELS = ("target", "background")
# Corpus tokens per hash partition, which bounds the memory needed to aggregate one partition.
RANGE_TOKENS = 1_500_000

_LOSSES = "n_tokens bigint, target_loss double, background_loss double"


class _TokenBlock:
    """The tokens of a stored block of texts, encoded as unigram and bigram count keys.

    A unigram key is the word id. A bigram key also packs the previous word's id plus one into the higher bits.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, id_bits: int):
        self.words = decompress_matrix(row["ids"][0].as_py(), 1)[:, 0]
        # Every text ends with the boundary token, which also serves as the start context of the next text.
        self.bigrams = (np.roll(self.words, 1) + 1) << id_bits | self.words
        self.is_target = row["is_target"][0].values.to_numpy(zero_copy_only=False)
        self.offsets = sizes_to_offsets(row["n_tokens"][0].values.to_numpy())

    def counts(
        self, text_mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and their counts for the texts selected by ``text_mask``."""
        token_mask = np.broadcast_to(text_mask, len(self.is_target)).repeat(
            np.diff(self.offsets)
        )
        return np.unique(
            np.concatenate([self.words[token_mask], self.bigrams[token_mask]]),
            return_counts=True,
        )


@dataclass(frozen=True)
class _CountExchange:
    """Shuffle stages that fetch corpus-wide counts for each block. ``token_counts`` has one total per ``MODELS`` entry."""

    vocabulary: Vocabulary
    strength: float
    token_counts: np.ndarray
    ranges: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = _TokenBlock(row, self.vocabulary.bits)
            (keys, background_counts), (target_keys, target_counts) = (
                block.counts(),
                block.counts(block.is_target),
            )
            counts = np.column_stack(
                [np.zeros_like(background_counts), background_counts]
            )
            counts[np.searchsorted(keys, target_keys), 0] = target_counts
            runs = encode_count_runs(keys, counts, self.ranges)
            yield from runs.append_column(
                "block", pa.repeat(row["block"][0], len(runs))
            ).to_batches()

    def reply(self, runs: pa.Table) -> pa.Table:
        _, totals, offsets = merge_count_runs(runs, len(MODELS))
        replies = [
            compress_matrix(totals[start:stop]) for start, stop in pairwise(offsets)
        ]
        return pa.table(
            {"block": runs["block"], "range": runs["range"], "totals": replies}
        )

    def score(self, row: pa.Table, replies: pa.Table) -> pa.Table:
        block = _TokenBlock(row, self.vocabulary.bits)
        id_bits = self.vocabulary.bits
        keys, _ = block.counts()
        totals = np.empty((len(keys), len(MODELS)))
        partition_totals = [
            decompress_matrix(reply, len(MODELS))
            for reply in replies.sort_by("range")["totals"].to_pylist()
        ]
        totals[get_partition_order(keys, self.ranges)[0]] = np.concatenate(
            partition_totals
        )
        in_training_set = np.column_stack(
            [block.is_target, np.ones_like(block.is_target)]
        )

        def sum_log_counts(
            doc_keys: np.ndarray,
            offsets: np.ndarray,
            doc_counts: np.ndarray,
            pseudocounts: np.ndarray,
        ) -> np.ndarray:
            leave_one_out_counts = totals[np.searchsorted(keys, doc_keys)] - doc_counts[
                :, None
            ] * in_training_set.repeat(np.diff(offsets), 0)
            return np.array(
                [
                    segment_sums(doc_counts * log_counts, offsets, np.float64)
                    for log_counts in np.log(leave_one_out_counts + pseudocounts).T
                ]
            )

        contexts = unique_per_segment((block.bigrams >> id_bits) - 1, block.offsets)
        bigrams = unique_per_segment(block.bigrams, block.offsets)
        word_counts = totals[
            np.searchsorted(keys[keys < 2**id_bits], bigrams[0] % 2**id_bits)
        ]
        priors = (
            self.strength
            * (word_counts + 1)
            / (self.token_counts + self.vocabulary.size)
        )
        losses = (
            sum_log_counts(*contexts, self.strength) - sum_log_counts(*bigrams, priors)
        ) / np.diff(block.offsets)
        columns = [row["doc_id"][0].values, np.diff(block.offsets), *losses]
        return pa.table(
            columns, ["doc_id", "n_tokens", "target_loss", "background_loss"]
        )


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    vocabulary_size: int | None = None,
    min_count: int = 5,
    strength: float = 1000.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and their difference ``score`` per row.

    The target model is trained on the rows where ``is_target`` is true, and the background model on all rows. To
    target an external sample, add it to ``docs``. The vocabulary contains every word occurring at least ``min_count``
    times in the target, optionally capped at the ``vocabulary_size`` most frequent. Losses are in nats per token, and
    a lower score is closer to the target. Scoring is leave-one-out: a row's own bigrams are subtracted from the
    counts, so being in the target gives it no advantage.

    End-of-text counts as a token, so null and empty texts have one token. Duplicate rows are all counted and get the
    same score. A null ``is_target`` is treated as false, and an empty target gives a uniform target model. Texts are
    never truncated, other columns are ignored, and empty input gives empty output.
    """
    labeled_docs = docs.select(
        "doc_id", "text", coalesce(is_target, lit(False)).alias("is_target")
    )
    vocabulary = fit_vocabulary(
        labeled_docs.filter("is_target").withColumn("language", lit(0)),
        vocabulary_size,
        min_count,
    )
    id_type = labeled_docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id array<{id_type}>, is_target array<boolean>, n_tokens array<bigint>, ids binary"
    blocks = labeled_docs.mapInArrow(partial(_tokenize_batches, vocabulary), schema)
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))

    doc_lengths = blocks.select(inline(arrays_zip("is_target", "n_tokens")))
    token_counts = (
        doc_lengths.selectExpr("sum(n_tokens * int(is_target))", "sum(n_tokens)")
        .fillna(0)
        .first()
    )
    exchange = _CountExchange(
        vocabulary,
        strength,
        np.array(token_counts),
        token_counts[1] // RANGE_TOKENS + 1,
    )
    runs = (
        blocks.drop("doc_id")
        .mapInArrow(exchange.send, f"{RUN_SCHEMA}, block bigint")
        .groupBy("range")
    )
    replies = runs.applyInArrow(
        lambda partition_runs: exchange.reply(partition_runs),
        "block bigint, range bigint, totals binary",
    )
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
    losses = cogrouped.applyInArrow(
        lambda block, block_replies: exchange.score(block, block_replies),
        f"doc_id {id_type}, {_LOSSES}",
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _tokenize_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, COUNTING_BLOCK_SIZE):
        (ids,), offsets = vocabulary.windows(
            Words(block["text"]), np.zeros(len(block), np.int64), order=1
        )
        columns = {
            "doc_id": block["doc_id"],
            "is_target": block["is_target"],
            "n_tokens": np.diff(offsets),
        }
        columns = {
            name: list_array(values, [0, len(block)])
            for name, values in columns.items()
        }
        yield pa.record_batch({**columns, "ids": [compress_matrix(ids[:, None])]})
