import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, when

from pullcast.operators import collection, joins, paging
from pullcast.operators.paging import Listings
from pullcast.operators.positions import (
    POSITION_COLUMN,
    filter_by_position,
    with_position,
)
from pullcast.sources.tables import read_table
from pullcast.workspace import materialize
from tests.comparing import assert_same_rows
from tests.made_up import make_numbered_records, make_response, write_tables


@pytest.mark.parametrize(
    "index_bytes", [joins.MAX_BROADCAST_BYTES, 2 * 4096], ids=["whole", "in parts"]
)
def test_filter_by_position_returns_only_selected_rows_across_files(
    spark, tmp_path, monkeypatch, index_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", index_bytes)
    spark.range(0, 210_000, 1, 3).write.parquet(f"{tmp_path}/rows")
    df = with_position(spark.read.parquet(f"{tmp_path}/rows"), "id")
    boundary_ids = [
        0,
        7,
        8,
        63,
        64,
        32_767,
        32_768,
        65_535,
        65_536,
        69_999,
        70_000,
        209_999,
    ]
    selected_ids = sorted(
        {*boundary_ids, *random.Random(1).sample(range(210_000), 300)}
    )
    assert (
        sorted(
            row.id
            for row in filter_by_position(
                df, df.filter(df.id.isin(selected_ids))
            ).collect()
        )
        == selected_ids
    )
    assert filter_by_position(df, df.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_filter_by_position_selects_one_row_among_duplicates_for_any_id(
    spark, tmp_path, kind
):
    selected_ids = [-(2**63), -65, -1, 0, 63, 64, 2**40 + 5, 2**63 - 1]
    spark.createDataFrame(
        [(n,) for n in [*selected_ids * 3, 5, 6]], "id long"
    ).write.save(f"{tmp_path}/rows", kind)
    df = with_position(spark.read.load(f"{tmp_path}/rows", kind, "id long"), "id")
    positions_df = (
        df.filter(df.id.isin(selected_ids))
        .groupBy("id")
        .agg(F.max(POSITION_COLUMN).alias(POSITION_COLUMN))
    )
    assert (
        sorted(row.id for row in filter_by_position(df, positions_df).collect())
        == selected_ids
    )


def test_superseded_response_is_not_reparsed_when_low_id_bits_collide(
    spark, tmp_path, monkeypatch
):
    attempts = [
        make_response("pulls", "replaced", response_id=5),
        make_response("pulls", make_numbered_records(1, 2), response_id=5 + 2**26),
    ]
    listings = Listings(
        read_table(
            spark, write_tables(tmp_path, api_responses=attempts * 2), "api_responses"
        )
    )
    original_parse_items = paging.parse_items

    def parse_or_fail_if_superseded(body, schema):
        return original_parse_items(
            when(
                body == "replaced", raise_error("An unwanted body was parsed.")
            ).otherwise(body),
            schema,
        )

    monkeypatch.setattr(paging, "parse_items", parse_or_fail_if_superseded)
    assert sorted(row.number for row in collection.pr_list(listings).collect()) == [
        1,
        2,
    ]


def test_materialized_and_file_backed_archives_produce_same_tables(spark, odd_folder):
    def build_tables(responses_df):
        listings = Listings(responses_df)
        listed_prs = listings.pr_numbers()
        return collection.contributors(
            listings, listed_prs
        ), collection.get_latest_listed_details(responses_df, listed_prs).drop("detail")

    responses_df = read_table(spark, odd_folder, "api_responses")
    for actual_df, expected_df in zip(
        build_tables(materialize(responses_df)), build_tables(responses_df)
    ):
        assert_same_rows(actual_df, expected_df)
