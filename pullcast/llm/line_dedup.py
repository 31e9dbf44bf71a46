"""Deduplicate lines shared by many documents, such as licences and footers, keeping one copy in the corpus.

Uses only built-in DataFrame functions. Lines are counted and joined as hashes and positions. Texts are not shuffled
while the positions to drop are computed, and each text is then rebuilt from its remaining lines.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from pullcast.errors import OptionError
from pullcast.llm.tables import digest, salted_join, materialize_lookup, materialize
from pullcast.operators.joins import null_safe_join

# The text hash distinguishes rows that share an id.
_ROW_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class LineDedupRule:
    """A line is common if, normalized, it has at least ``min_chars`` code points and occurs in ``min_documents`` documents."""

    min_documents: int = 3
    min_chars: int = 20

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise OptionError("A line cannot be common in fewer than two documents.")


def normalize_line(line: Column) -> Column:
    """Trim ASCII whitespace from both ends of the line and lowercase its ASCII letters."""
    trimmed = btrim(line, lit(string.whitespace))
    # lower() is several times faster than translate() but also changes non-ASCII letters, so use it only on ASCII lines.
    translated = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(trimmed)).otherwise(
        translated
    )


def remove_common_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, the original ``n_lines``, ``n_dropped`` and ``dropped_lines`` per row.

    Texts of any length are split on line feeds, and ``dropped_lines`` is zero-based. A common line is kept only in the
    document with the largest ``doc_id`` that contains it, where all its occurrences remain. Null text is treated as one
    empty line. Rows with the same id, including exact duplicates, count as one document but each produce an output row.
    The same applies to null ids, which sort lowest. Extra columns are ignored, and empty input yields empty output.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    line_hashes = materialize(_hash_lines(texts, rule.min_chars)).filter(
        "line_hash IS NOT NULL"
    )
    occurrences = salted_join(
        line_hashes,
        materialize(_find_common_lines(line_hashes, rule.min_documents)),
        "line_hash",
        "n_uses",
    )
    duplicates_by_row = occurrences.filter("NOT doc_id <=> keeper").groupBy(*_ROW_KEY)
    drop_positions = duplicates_by_row.agg(
        sort_array(collect_set("position")).alias("dropped_lines")
    )

    joined = null_safe_join(
        texts, materialize_lookup(drop_positions), _ROW_KEY, "left"
    ).withColumn("lines", split("text", "\n"))
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped_lines), position -> lines[position])"
    return joined.selectExpr(
        "doc_id",
        f"if(dropped_lines IS NULL, text, array_join({kept_lines_expr}, chr(10))) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(dropped_lines), 0)) AS n_dropped",
        "coalesce(dropped_lines, array()) AS dropped_lines",
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Hash each normalized line. Short keys get a null hash, since filtering on the key would compute it twice."""
    lines = texts.select(
        *_ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    normalized = lines.filter(octet_length("line") >= min_chars).withColumn(
        "key", normalize_line(col("line"))
    )
    return normalized.select(
        *_ROW_KEY,
        "position",
        when(length("key") >= min_chars, digest("key")).alias("line_hash"),
    )


def _find_common_lines(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    docs_by_line = (
        line_hashes.groupBy("line_hash", "doc_id").count().groupBy("line_hash")
    )
    aggregations = (
        count("*").alias("n_documents"),
        F.sum("count").alias("n_uses"),
        F.max("doc_id").alias("keeper"),
    )
    return docs_by_line.agg(*aggregations).filter(col("n_documents") >= min_documents)
