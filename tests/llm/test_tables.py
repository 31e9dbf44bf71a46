from pyspark.sql.functions import expr

from pullcast.llm.copies import deduplicate_texts
from pullcast.llm.tables import digest, semi_join_documents, anti_join_documents
from tests.llm.texts import (
    documents,
    apply_random_edits,
    sorted_rows,
    make_edge_case_rows,
    prose,
)
from tests.test_plans import get_final_plan


def test_semi_and_anti_joins_on_stored_documents_do_not_shuffle_text(
    spark, tmp_path, without_broadcasts
):
    documents(spark, make_edge_case_rows()).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    is_selected = expr("coalesce(length(text) % 2 = 0, true)")
    keys_df = docs.filter(is_selected).select("doc_id", digest())
    for result_df, predicate in (
        (semi_join_documents(docs, keys_df), is_selected),
        (anti_join_documents(docs, keys_df), ~is_selected),
    ):
        assert "Exchange hashpartitioning" not in get_final_plan(result_df)
        assert sorted_rows(result_df) == sorted_rows(docs.filter(predicate))


def test_large_near_duplicate_cluster_reduces_to_few_texts_regardless_of_row_order(
    spark,
):
    rows = [(0, apply_random_edits(prose(1, 300), seed, 2)) for seed in range(1000)] + [
        (1, prose(2))
    ] * 500
    rows += [(seed, f"{prose(3, 100)} {prose(seed, 60)}") for seed in range(10, 310)]
    actual, actual_reversed = (
        sorted_rows(deduplicate_texts(documents(spark, input_rows))[0])
        for input_rows in (rows, rows[::-1])
    )
    assert actual == actual_reversed and sorted(row[0] for row in actual if row[0]) == [
        1,
        *range(10, 310),
    ]
    assert 1 <= sum(row[0] == 0 for row in actual) <= 10
