"""Split texts at token boundaries so that a tokenizer processes each distinct chunk only once.

A chunk ends before ASCII whitespace that follows a non-whitespace character, and before sentence punctuation that
follows an ASCII letter. Byte-level BPE and WordPiece both start a new word at these positions, whatever follows.
"""

import os
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pullcast.errors import InputError
from pullcast.llm.arrays import binary_array, to_utf8_buffer

# Larger blocks have a lower ratio of distinct chunks to total chunks.
TOKENIZING_BLOCK_SIZE = 16 * 2**20

_SPACE, _MARK, _LETTER = 1, 2, 3
_CHAR_CLASSES = {
    _SPACE: string.whitespace,
    _MARK: ".,;:!?",
    _LETTER: string.ascii_letters,
}
_BYTE_TO_CLASS = bytes(
    sum(char_class for char_class, chars in _CHAR_CLASSES.items() if chr(byte) in chars)
    for byte in range(256)
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks. ``picks[offsets[j]:offsets[j + 1]]`` holds text ``j`` as indices into ``distinct``."""

    distinct: list[str]
    picks: np.ndarray
    offsets: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    data, text_offsets = to_utf8_buffer(texts)
    char_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] == _SPACE) & (char_classes[:-1] != _SPACE)
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_non_ascii] = ~np.isin(
        data[after_non_ascii - 2].astype(np.int32) << 8 | data[after_non_ascii - 1],
        UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[1:-1] |= (char_classes[1:] == _MARK) & (char_classes[:-1] == _LETTER)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    distinct = (
        encoded.dictionary.cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return Chunks(
        distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, text_offsets)
    )


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return ``path``, falling back to the file ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it."
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    if not os.path.isfile(path):
        raise InputError(f"The tokenizer file {path} does not exist.")
    return path
