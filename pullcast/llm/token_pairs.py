"""Align the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) at their shared byte boundaries."""

import json
import os
import re
import string
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pullcast.errors import InputError
from pullcast.llm.arrays import (
    binary_array,
    to_utf8_buffer,
    concat_segments,
    list_array,
    sizes_to_offsets,
    sizes_of,
    segment_sums,
)
from pullcast.llm.bpe import read_byte_level_config, build_token_bytes
from pullcast.llm.chunks import UNICODE_SPACE_SUFFIXES, resolve_tokenizer_path

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
_PIECE_SPACE = "▁"
_CHUNK_BATCH_SIZE = 256


@dataclass(frozen=True)
class TokenizerPair:
    """Both tokenizers in serialized form, and the bytes that each token id decodes to."""

    a_description: str
    b_model: bytes
    a_spellings: pa.Array
    b_spellings: pa.Array

    @property
    def link_type(self) -> np.dtype:
        """The dtype of a link, which packs two token ids into one integer as ``a_id * b_vocab_size + b_id``."""
        return np.dtype(
            "<u4" if len(self.a_spellings) * len(self.b_spellings) <= 2**32 else "<i8"
        )


def load_tokenizer_pair(
    bpe_path: str | None = None, sentencepiece_path: str | None = None
) -> TokenizerPair:
    """Load both tokenizer files. Special token strings are treated as plain text."""
    config = read_byte_level_config(bpe_path)
    path = resolve_tokenizer_path(sentencepiece_path, DEFAULT_PIECE_MODEL)
    model = SentencePieceProcessor(model_file=path)
    pieces = model.id_to_piece(list(range(len(model))))
    if any(_PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in pieces):
        raise InputError(
            f"The pieces of {path} reach across words, so they cannot be aligned word by word."
        )
    decoded_pieces = [
        (
            bytes.fromhex(re.sub("<0x|>", "", piece))
            if model.is_byte(piece_id)
            else piece.replace(_PIECE_SPACE, " ")
        )
        for piece_id, piece in enumerate(pieces)
    ]
    return TokenizerPair(
        json.dumps(config | {"truncation": None, "padding": None, "added_tokens": []}),
        model.serialized_model_proto(),
        build_token_bytes(config),
        pa.array(decoded_pieces, pa.large_binary()),
    )


class Aligner:
    """Aligns the two tokenizations of blocks of texts within a task.

    Neither tokenizer merges a word with the space that follows it, so texts are split into chunks at those positions
    and each distinct chunk is tokenized only once per block.
    """

    def __init__(self, pair: TokenizerPair):
        # Each task has one core, but tokenizers would otherwise start a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._pair = pair
        self._a = Tokenizer.from_str(pair.a_description)
        self._b = SentencePieceProcessor(model_proto=pair.b_model, num_threads=1)

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return ``n_a``, ``n_b``, ``n_groups``, ``groups`` and packed ``links`` for each space-prefixed text."""
        chunks, indices, offsets = _split_distinct_chunks(texts)
        chunk_results, is_lossless = self._align_chunks(chunks)
        has_tokens = (segment_sums(~is_lossless[indices], offsets) == 0) & (
            sizes_of(texts) > 0
        )
        indices, offsets = indices[
            has_tokens.repeat(np.diff(offsets))
        ], sizes_to_offsets(np.diff(offsets) * has_tokens)
        return {
            **{
                name: segment_sums(chunk_results[name][indices], offsets)
                for name in ("n_a", "n_b", "n_groups")
            },
            "groups": _join_segments(
                chunk_results["groups"].take(indices), offsets, ";"
            ),
            "links": concat_segments(chunk_results["links"], indices, offsets).cast(
                pa.binary()
            ),
        }

    def _align_chunks(
        self, chunks: pa.Array
    ) -> tuple[dict[str, pa.Array | np.ndarray], np.ndarray]:
        """Return each chunk's alignment and whether both tokenizers round-trip it. Lossy chunks get no tokens."""
        pair = self._pair
        words = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = [
            (self._a_ids(words, sizes_of(chunks)), pair.a_spellings),
            (self._b_ids(words), pair.b_spellings),
        ]
        decoded = (
            concat_segments(token_bytes, ids.values, ids.offsets.to_numpy())
            for ids, token_bytes in encodings
        )
        is_lossless = pc.and_(*(pc.equal(text, chunks) for text in decoded)).to_numpy(
            zero_copy_only=False
        )
        a_ids, b_ids = (
            ids.filter(is_lossless).flatten().to_numpy() for ids, _ in encodings
        )

        a_ends = sizes_to_offsets(sizes_of(pair.a_spellings)[a_ids])
        b_ends = sizes_to_offsets(sizes_of(pair.b_spellings)[b_ids])
        a_splits = np.flatnonzero(np.isin(a_ends, b_ends, kind="table"))
        b_splits = np.flatnonzero(np.isin(b_ends, a_ends, kind="table"))
        group_offsets = np.searchsorted(
            a_ends[a_splits], sizes_to_offsets(sizes_of(chunks) * is_lossless)
        )
        id_strings = (
            _join_segments(pa.array(ids).cast(pa.string()), splits, ",")
            for ids, splits in ((a_ids, a_splits), (b_ids, b_splits))
        )
        links = (
            a_ids[a_splits[1:] - 1].astype(np.int64) * len(pair.b_spellings)
            + b_ids[b_splits[1:] - 1]
        )
        results = {
            "n_a": np.diff(a_splits[group_offsets]),
            "n_b": np.diff(b_splits[group_offsets]),
            "n_groups": np.diff(group_offsets),
            "groups": _join_segments(
                pc.binary_join_element_wise(*id_strings, "|"), group_offsets, ";"
            ),
            "links": binary_array(links.astype(pair.link_type), group_offsets),
        }
        return results, is_lossless

    def _a_ids(self, words: list[str], word_sizes: np.ndarray) -> pa.ListArray:
        """Encode words with tokenizer A, using the byte lengths of the tokens to find where each word's ids end."""
        id_batches = (
            self._a.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(words, _CHUNK_BATCH_SIZE)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        token_ends = sizes_to_offsets(sizes_of(self._pair.a_spellings)[ids])
        return list_array(
            ids, np.searchsorted(token_ends, sizes_to_offsets(word_sizes))
        )

    def _b_ids(self, words: list[str]) -> pa.ListArray:
        """Encode words with tokenizer B, stripping each leading space because SentencePiece adds it back."""
        list_type = pa.list_(pa.int32())
        stripped_words = (word[1:] for word in words)
        id_arrays = [
            pa.array(self._b.encode(list(batch)), list_type)
            for batch in batched(stripped_words, 16 * _CHUNK_BATCH_SIZE)
        ]
        return pa.chunked_array(id_arrays, list_type).combine_chunks()


def _split_distinct_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split space-prefixed texts and return the distinct chunks, their dictionary indices and per-text offsets."""
    data, text_offsets = to_utf8_buffer(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()).fill_null(b""), b" ")
    )
    spaces = np.flatnonzero(data == 0x20)
    prev_byte = data.take(spaces - 1, mode="clip")
    prev_two_bytes = (
        data.take(spaces - 2, mode="clip").astype(np.int32) << 8 | prev_byte
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(
        prev_byte, list(string.whitespace.encode())
    ) & ~np.isin(prev_two_bytes, UNICODE_SPACE_SUFFIXES)
    # SentencePiece adds no leading space to an empty string, so a trailing space stays with the preceding word.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def _join_segments(parts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(list_array(parts, offsets), separator)
