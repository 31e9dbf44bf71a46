"""Byte-level BPE with a pair occurrence index.

Instead of merging one word at a time, a task concatenates all distinct words in a block of its partition into one
array and indexes the positions of every mergeable pair. Each merge is then applied once, in ascending rank order, to
all of its positions in one vectorized step, and only the index entries of neighbouring pairs are updated.
"""

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)
from tokenizers.pre_tokenizers import ByteLevel

from pullcast.errors import InputError
from pullcast.llm.arrays import (
    binary_array,
    iter_block_slices,
    blockwise_udf,
    to_utf8_buffer,
    concat_segments,
    list_array,
    look_up,
    sizes_to_offsets,
    sizes_of,
    segment_sums,
    iter_text_blocks,
)
from pullcast.llm.chunks import split_into_chunks, resolve_tokenizer_path
from pullcast.llm.memory import map_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Encoding needs about 20x the block size in memory, at the same time as the returned ids fill the heap.
ENCODING_BLOCK_SIZE = 4 * 2**20

# The regex that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Tokenizer files map printable Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)
_SENTINEL = -1
_PAIR_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class BpeVocabulary:
    """A BPE vocabulary. ``merges`` holds the (left, right, merged) ids for each rank, and ``pairs`` is sorted."""

    byte_ids: np.ndarray
    merges: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    spellings: pa.Array
    added_ids: dict[str, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_into_chunks(texts)
        added_pattern = regex.compile(r"(\L<tokens>)", tokens=list(self.added_ids))
        word_to_index = {token: index for index, token in enumerate(self.added_ids)}
        indices, offsets = [], [0]
        for chunk in chunks.distinct:
            for part in (
                added_pattern.split(chunk)
                if any(map(chunk.__contains__, self.added_ids))
                else (chunk,)
            ):
                for word in (part,) if part in self.added_ids else _pretokenize(part):
                    indices.append(word_to_index.setdefault(word, len(word_to_index)))
            offsets.append(len(indices))
        added_ids = binary_array(
            np.array([*self.added_ids.values()], np.int32),
            np.arange(len(self.added_ids) + 1),
        )
        word_ids = self._merged(
            pa.array(list(word_to_index)[len(self.added_ids) :], pa.large_string())
        )
        chunk_ids = concat_segments(
            pa.concat_arrays([added_ids, word_ids]),
            np.array(indices, np.int64),
            np.array(offsets),
        )
        ids, byte_offsets = to_utf8_buffer(
            concat_segments(chunk_ids, chunks.picks, chunks.offsets)
        )
        return list_array(ids.view(np.int32), byte_offsets // 4)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings))),
            ids,
            None,
        )
        text_bytes = concat_segments(
            self.spellings, valid_ids, sizes_to_offsets(sizes_of(id_lists))
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges and return each word's token ids, packed as 32-bit integers.

        Symbols form a doubly linked list, with one extra sentinel position serving as the boundary of every word.
        """
        data, offsets = to_utf8_buffer(words)
        sentinel_pos = len(data)
        symbols = np.append(self.byte_ids[data], np.int32(_SENTINEL))
        next_pos, prev_pos = (
            np.arange(step, sentinel_pos + 1 + step, dtype=np.int32) for step in (1, -1)
        )
        next_pos[offsets - 1] = prev_pos[offsets] = sentinel_pos
        rank_at = np.full(sentinel_pos + 1, _SENTINEL, np.int32)
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            pairs = _pair_keys(symbols[positions], symbols[next_pos[positions]])
            rank_at[positions] = ranks = look_up(
                self.pairs, self.pair_ranks, pairs, _SENTINEL
            )
            order = ranks.argsort()
            positions, ranks = positions[order], ranks[order]
            run_starts = np.flatnonzero(np.diff(ranks, prepend=_SENTINEL))
            for rank, (start, stop) in zip(
                ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(ranks)])
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions[start:stop])

        for start in range(0, sentinel_pos, _PAIR_BATCH_SIZE):
            index_pairs(
                np.arange(
                    start, min(start + _PAIR_BATCH_SIZE, sentinel_pos), dtype=np.int32
                )
            )
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left_id, right_id, merged_id = self.merges[rank]
            positions = np.concatenate(positions_by_rank.pop(rank))
            # Skip stale index entries: an earlier merge may have consumed one of the pair's symbols.
            positions = positions[rank_at[positions] == rank]
            if not len(positions):
                continue
            if left_id == right_id:
                positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions], rank_at[right_positions] = (
                merged_id,
                _SENTINEL,
                _SENTINEL,
            )
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            predecessors = prev_pos[positions]
            index_pairs(
                np.concatenate([positions, predecessors[rank_at[predecessors] != rank]])
            )
        is_token = symbols[:-1] != _SENTINEL
        return binary_array(
            symbols[:-1][is_token], sizes_to_offsets(segment_sums(is_token, offsets))
        )


def read_byte_level_config(path: str | None = None) -> dict:
    """Read a ``tokenizers`` JSON file, raising ``InputError`` unless it describes plain byte-level BPE."""
    path = resolve_tokenizer_path(path, DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.setdefault("added_tokens", [])
    unsupported_features = {
        "another model": model.get("type") != "BPE",
        "a normalizer": config.get("normalizer"),
        "another way to split words": pretokenizer.get("type") != "ByteLevel"
        or not pretokenizer.get("use_regex", True),
        "a prefix space": pretokenizer.get("add_prefix_space"),
        "word affixes": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "skipped merges": model.get("dropout") or model.get("ignore_merges"),
        "added tokens that reach beyond a word": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or regex.search(r"[\s.,;:!?]", token["content"])
            for token in added_tokens
        ),
    }
    if violations := [
        feature for feature, is_used in unsupported_features.items() if is_used
    ]:
        raise InputError(
            f"{path} is not plain byte-level BPE. It has {', '.join(violations)}."
        )
    return config


def build_token_bytes(config: dict) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    vocabulary = config["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )


def load_bpe_vocabulary(path: str | None = None) -> BpeVocabulary:
    config = read_byte_level_config(path)
    vocab = config["model"]["vocab"]
    rules = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in rules],
        np.int32,
    ).reshape(-1, 3)
    pairs, ranks = np.unique(_pair_keys(merges[:, 0], merges[:, 1]), return_index=True)
    byte_to_code_point = {
        byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
    }
    byte_ids = np.array(
        [vocab[chr(byte_to_code_point.get(byte, byte))] for byte in range(256)],
        np.int32,
    )
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    return BpeVocabulary(
        byte_ids,
        merges,
        pairs,
        ranks.astype(np.int32),
        build_token_bytes(config),
        added_ids,
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids``, matching the ``tokenizers`` library.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in a binary column. ``decode`` adds
    the decoded text as ``decoded``, without needing a second Python worker.

    Texts are never truncated. Null and empty texts produce no ids. No special tokens are added, but any that appear
    in the text are encoded to their ids. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output. No shuffle is performed.
    """
    schema = StructType([docs.schema["doc_id"]]).add("n_tokens", LongType())
    schema = schema.add(
        "token_ids", BinaryType() if packed else ArrayType(IntegerType())
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ENCODING_BLOCK_SIZE):
            ids = vocabulary.encode(block["text"])
            for rows in iter_block_slices(sizes := sizes_of(ids).astype(np.int64)):
                token_ids = _pack_token_ids(ids[rows]) if packed else ids[rows]
                batch = pa.record_batch(
                    {
                        "doc_id": block["doc_id"][rows],
                        "n_tokens": sizes[rows],
                        "token_ids": token_ids,
                    }
                )
                yield (
                    batch.append_column("decoded", vocabulary.decode(ids[rows]))
                    if decode
                    else batch
                )

    # Avoid a scalar UDF here: the optimizer would re-evaluate it for every reference to the ids.
    return map_texts(
        docs.select("doc_id", "text"),
        encode_batches,
        schema.add("decoded", StringType()) if decode else schema,
    )


def decode_tokens(token_ids: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Decode an array of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    return blockwise_udf(vocabulary.decode, "string")(token_ids)


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    return binary_array(
        id_lists.flatten().to_numpy().astype("<u4"),
        sizes_to_offsets(sizes_of(id_lists)),
    ).cast(pa.binary())


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or text.strip().isprintable():
        return _PRETOKENIZE_PATTERN.findall(text)
    # Regex engines disagree on whether recently added code points are letters, so defer to the tokenizers library.
    return [
        text[start:stop]
        for _, (start, stop) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting from the left, so merges do not overlap."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
