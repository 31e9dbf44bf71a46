"""Count greedy longest-match WordPiece tokens in linear time (Song et al. 2021).

The vocabulary is stored as a trie. When the next character has no matching edge, the node's failure link points
to the node for the suffix left after popping the longest matching pieces, and the node stores how many pieces
were popped. Matching therefore never backtracks or materializes the pieces.
"""

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from pullcast.errors import InputError
from pullcast.llm.arrays import blockwise_udf, struct_array, segment_sums
from pullcast.llm.chunks import (
    TOKENIZING_BLOCK_SIZE,
    split_into_chunks,
    resolve_tokenizer_path,
)

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
CONTINUATION_PREFIX = "##"

# A word is a single punctuation mark, or a run of characters other than punctuation and whitespace.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
# The trie has one root for word-initial pieces and one for continuation pieces.
_START, _INSIDE, _NOWHERE = 0, 1, -1


@dataclass(frozen=True)
class WordPieceAutomaton:
    edges: list[dict[str, int]]
    failure_links: list[int]
    popped_pieces: list[int]

    def pieces_in(self, word: str) -> int:
        """Return the number of greedy longest-match pieces in ``word``, or 0 if it cannot be tokenized."""
        edges = self.edges
        failure_links = self.failure_links
        pop_counts = self.popped_pieces
        node, count = _START, 0
        for character in word:
            while character not in edges[node]:
                count += pop_counts[node]
                if (node := failure_links[node]) == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node > _INSIDE:
            count += pop_counts[node]
            node = failure_links[node]
        return count if node == _INSIDE else 0

    def count(self, texts: pa.Array) -> pa.StructArray:
        chunks = split_into_chunks(texts)
        piece_counts, offsets = [], [0]
        for chunk in chunks.distinct:
            piece_counts += map(self.pieces_in, _WORD_PATTERN.findall(chunk))
            offsets.append(len(piece_counts))
        piece_counts, offsets = np.array(piece_counts, np.int64), np.array(offsets)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return segment_sums(
                segment_sums(word_values, offsets)[chunks.picks], chunks.offsets
            )

        return struct_array(
            n_tokens=sum_per_text(np.maximum(piece_counts, 1)),
            n_words=sum_per_text(piece_counts >= 0),
            n_unknown=sum_per_text(piece_counts == 0),
        )


def build_automaton(pieces: Iterable[str]) -> WordPieceAutomaton:
    """Build the automaton for a vocabulary whose continuation pieces are prefixed with ``##``."""
    edges: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for piece in pieces:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE if is_continuation else _START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = edges[node].setdefault(character, len(edges))
            if node == len(edges):
                edges.append({})
        terminal_nodes.add(node)

    failure_links = [_NOWHERE] * len(edges)
    pop_counts = [0] * len(edges)
    queue = deque([_START, _INSIDE])
    while queue:
        parent = queue.popleft()
        for character, node in edges[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _INSIDE, 1
                continue
            fallback = failure_links[parent]
            count = pop_counts[parent]
            while fallback != _NOWHERE and character not in edges[fallback]:
                fallback, count = failure_links[fallback], count + pop_counts[fallback]
            if fallback != _NOWHERE:
                failure_links[node], pop_counts[node] = (
                    edges[fallback][character],
                    count,
                )
    return WordPieceAutomaton(edges, failure_links, pop_counts)


def read_pieces(path: str | None = None) -> list[str]:
    """Read pieces from a text file (one per line), a WordPiece ``.json`` file or a SentencePiece ``.model`` file.

    SentencePiece marks word-initial pieces rather than continuations, so its pieces are converted to the ``##``
    convention. Its single-character pieces are allowed at any position in a word.
    """
    file = Path(resolve_tokenizer_path(path, DEFAULT_VOCABULARY))
    if file.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(file))
        special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_token_checks)
        ]
        initial_pieces = [
            piece.removeprefix("▁")
            for piece in pieces
            if piece[0] == "▁" or len(piece) == 1
        ]
        return sorted(
            {
                *filter(None, initial_pieces),
                *(CONTINUATION_PREFIX + piece for piece in pieces if piece[0] != "▁"),
            }
        )
    if file.suffix == ".json":
        model = json.loads(file.read_bytes())["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise InputError(
                f"{file} does not mark continuing pieces with {CONTINUATION_PREFIX}."
            )
        return list(model["vocab"])
    return file.read_text(encoding="utf-8").split("\n")


def count_word_pieces(docs_df: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_words`` and ``n_unknown`` for each input row.

    Words are split on whitespace, and each punctuation mark is its own word. A word that cannot be tokenized counts
    as a single unknown token. There is no limit on word or text length, and null or empty texts have zero counts.
    Duplicate rows are preserved, other columns of ``docs_df`` are ignored, and empty input produces empty output.
    No shuffle is required.
    """
    count_udf = blockwise_udf(
        automaton.count,
        "n_tokens bigint, n_words bigint, n_unknown bigint",
        TOKENIZING_BLOCK_SIZE,
    )
    return docs_df.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
