"""Synthetic test data: prose generated from made-up words, and edge-case rows."""

import random
import re
import string
from collections.abc import Collection, Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pullcast.sources.literals import create_small_df

_SYLLABLES = "ba de fi go ku la me ni po ra se ti vo wu".split()
_WORDS = [
    "".join(parts) for size in (2, 3, 4) for parts in product(_SYLLABLES, repeat=size)
]
_PHRASES = [
    "of the",
    "in a",
    "and",
    "to the",
    "it is",
    "that was",
    "with",
    "on the",
    "the",
    "a",
    "",
    "",
    "",
]
# Column names that the operators also use internally.
CLASHING_COLUMNS = "digest score kept group n_tokens key row node words template label language first host shard".split()
# IDs reserved in every vocabulary: one text boundary marker and 96 word shapes.
FIXED_IDS = 97

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "  wide  　\nspaces\u0085    x\x1c y",
    "it's I'LL we've 'd ''s 3.14, 1,000!",
    "\U0001f600 é 日本語。 \x00 � ՘a꟎1",
    "a<|endoftext|>b  <|endoftext|>\n\n<|endoftext|><|endoftext|> <|endoftext",
    "aaaaaaa ....... !!!!!!!!! ======== \n\n\n\n\n 000000",
    "x" * 30_000,
    "the same line\n" * 40,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences that mix made-up words with common English ones."""
    rng, tokens = random.Random(seed), []
    while len(tokens) < words:
        tokens += [
            *rng.choice(_PHRASES).split(),
            rng.choice(_WORDS) + rng.choice(["", "", "", "", ",", "."]),
        ]
    return " ".join(tokens[:words])


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def mask_unknown_words(text: str | None, known_words: Collection[str]) -> list[str]:
    """Tokenize a text as the n-gram model does, replacing unknown words with their shape (character classes and length)."""
    common_punctuation = set(".,;:!?'\"()-")
    char_classes = [
        set(string.ascii_uppercase),
        set(string.digits),
        common_punctuation,
        set(string.punctuation) - common_punctuation,
    ]

    def get_word_shape(word: str) -> str:
        has_lower_case = not word.isascii() or word != word.upper()
        flags = [
            has_lower_case,
            *(char_class & set(word) for char_class in char_classes),
            *(len(word.encode()) > n for n in (4, 20)),
        ]
        return "shape:" + "".join(str(int(bool(flag))) for flag in flags)

    return [
        word if word in known_words else get_word_shape(word)
        for word in re.findall(r"[^\x20\x09-\x0d]+", text or "")
    ]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and very long texts, null IDs, a duplicate row, and one ID shared by two texts."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000)]))
    return [
        *rows,
        (None, prose(2)),
        (None, None),
        (50, prose(3)),
        (50, prose(3)),
        (51, prose(4)),
        (51, prose(5)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of IDs, texts and optional languages, plus columns that clash with internal column names."""
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_clashing_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def set_phrases(seed: int, jumbled: bool = False) -> str:
    """Generate prose with bigrams drawn from 800 rarer words of the same shape. Pairings are fixed unless ``jumbled``."""
    rng, phrases = random.Random(seed), []
    for _ in range(40):
        left_id = rng.randrange(400)
        random_right_id = rng.randrange(400)
        phrases += [
            f"c{rng.randrange(100, 400)} " * 2
            + f"left{left_id:03} right{random_right_id if jumbled else left_id:03}"
        ]
    return " ".join([prose(seed, 40), *phrases])
