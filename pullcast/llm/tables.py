"""Helpers for materializing intermediate tables and filtering documents without shuffling their text.

Ids may be null or duplicated, so documents are keyed by both ``doc_id`` and the ``digest`` of their text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from pullcast.operators.joins import null_safe_join, broadcast_if_small
from pullcast.operators.positions import (
    POSITION_COLUMN,
    has_row_index,
    filter_by_position,
    with_position,
)
from pullcast.session import get_shuffle_partitions
from pullcast.workspace import resolve_output_folder

DOCUMENT_KEY = ("doc_id", "digest")
# Target number of rows per salt bucket when joining on a hot key.
PIECE_ROWS = 100


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back, so it survives executor loss.

    Unlike a checkpoint, the table has columnar compression and gives the optimizer accurate size statistics.
    """
    path = resolve_output_folder(df.sparkSession, None, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join: broadcast if small, otherwise shuffled so that Spark can split skewed keys."""
    return broadcast_if_small(materialize(df))


def digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, treating null as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32)).alias("digest")


def anti_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents with no match in ``keys_df``, which holds ``digest`` and any columns of ``docs``."""
    return _filter_by_keys(docs, materialize(keys_df.distinct()), "left_anti")


def semi_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents with a match in ``keys_df``, which holds ``digest`` and any columns of ``docs``."""
    return _filter_by_keys(docs, materialize(keys_df.distinct()), "left_semi")


def salted_join(
    df: DataFrame, summary_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Join ``df`` to ``summary_df``, which has one row per ``key`` with that key's row count in ``count_col``.

    Only the most frequent keys are salted, up to the number of shuffle partitions. This bounds the broadcast size and
    leaves no key with more rows than an average task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        summary_df.filter(col(count_col) > PIECE_ROWS)
        .select(key, count_col)
        .orderBy(desc(count_col), key)
        .limit(num_partitions)
    )
    salt_counts = hot_keys.select(
        key,
        least(ceil(col(count_col) / PIECE_ROWS), lit(8 * num_partitions)).alias(
            "_pieces"
        ),
    )
    salt_counts = broadcast(salt_counts)
    num_salts = coalesce("_pieces", lit(1))
    salted = df.join(salt_counts, key, "left").withColumn(
        "_pieces", pmod(xxhash64(*df.columns), num_salts)
    )
    replicated = summary_df.join(salt_counts, key, "left").withColumn(
        "_pieces", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [key, "_pieces"]).drop("_pieces")


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Null ids sort last.

    ``members`` is a materialized table with ``doc_id``, ``digest`` and ``group`` for each row of ``docs``.
    """
    sort_key = struct(isnull("doc_id").alias("last"), *DOCUMENT_KEY)
    groups = members.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    duplicate_members = members.join(
        materialize_lookup(groups.filter("size > 1")), "group"
    )
    key_counts = duplicate_members.groupBy(
        *DOCUMENT_KEY, (sort_key == col("first")).alias("is_first")
    ).count()
    keys_to_remove = materialize(key_counts.filter("NOT is_first OR count > 1"))
    retained_docs = _filter_by_keys(
        docs, keys_to_remove.select(*DOCUMENT_KEY), "left_anti"
    )
    # Duplicate rows share a key, so the anti join removed all of them and one copy must be restored.
    keys_to_restore = keys_to_remove.filter("is_first").select(*DOCUMENT_KEY)
    if keys_to_restore.isEmpty():
        return retained_docs
    return retained_docs.union(
        _filter_by_keys(docs, keys_to_restore, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter by the materialized ``keys_df``: broadcast it if small, otherwise filter by row position if possible."""
    hinted_keys = broadcast_if_small(keys_df)
    other_cols = [name for name in keys_df.columns if name != "digest"]
    if (
        hinted_keys is keys_df
        and has_row_index(docs)
        and POSITION_COLUMN not in docs.columns
    ):
        indexed_docs = with_position(docs, "doc_id")
        positions = null_safe_join(
            indexed_docs.select(POSITION_COLUMN, digest(), *other_cols),
            keys_df,
            keys_df.columns,
            how,
        )
        return filter_by_position(indexed_docs, positions).drop(POSITION_COLUMN)
    join_conditions = [docs[name].eqNullSafe(hinted_keys[name]) for name in other_cols]
    return docs.join(
        hinted_keys,
        [digest(docs["text"]) == hinted_keys["digest"], *join_conditions],
        how,
    )
