import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, spark_partition_id

from pullcast.operators import joins, quantiles
from pullcast.operators.ordering import top_n_per_group, with_rank, with_running_totals


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, configure):
    """Run the test once with default settings and once with broadcast joins disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = random.Random(1)
    groups = [
        rng.choice(["hot", "hot", None, f"small{rng.randrange(40)}"])
        for _ in range(4000)
    ]
    return pd.DataFrame(
        {
            "group": groups,
            "place": rng.sample(range(4000), 4000),
            "amount": np.arange(4000) % 7,
        }
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_ranks_and_running_totals_continue_across_partitions(
    spark, either_join, skewed, by
):
    expected = skewed.sort_values("place").reset_index(drop=True)
    grouped_amounts = expected.groupby(
        by or np.zeros(len(expected)), dropna=False
    ).amount
    df = spark.createDataFrame(skewed)

    ranked = with_rank(df, by, ["place"], "rank").orderBy("place").toPandas()
    assert ranked["rank"].tolist() == (grouped_amounts.cumcount() + 1).tolist()
    assert ranked.group_rows.tolist() == grouped_amounts.transform("size").tolist()

    totals = (
        with_running_totals(df, by, ["place"], ["amount"]).orderBy("place").toPandas()
    )
    assert totals.running_amount.tolist() == grouped_amounts.cumsum().tolist()
    assert totals.total_amount.tolist() == grouped_amounts.transform("sum").tolist()
    assert (
        totals.next_amount.fillna(-1).tolist()
        == grouped_amounts.shift(-1).fillna(-1).tolist()
    )


def test_ranking_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 80_000, 1, 16).selectExpr(
        "if(id < 0, 'other', 'hot') AS group", "id div 100000 AS place"
    )
    ranked_df = with_rank(duplicates_df, ["group"], ["place"], "rank")
    assert ranked_df.agg(
        count_distinct("rank"), F.min("rank"), F.max("rank")
    ).first() == (80_000, 1, 80_000)
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 30_000
    )


@pytest.mark.parametrize("limit", [3, 1500, 0, None])
def test_top_n_per_group_keeps_first_rows_of_each_group(spark, skewed, limit):
    actual = top_n_per_group(
        spark.createDataFrame(skewed), ["group"], [desc("place")], limit, "rank"
    ).toPandas()
    expected = (
        skewed.sort_values("place", ascending=False)
        .groupby("group", dropna=False)
        .head(limit or len(skewed))
    )
    assert sorted(actual.place) == sorted(expected.place)


def test_quantiles_of_large_groups_are_exact_for_edge_case_distributions(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_CELLS", 50)
    rng = np.random.default_rng(2)
    groups = {
        "long tail": np.exp(rng.normal(0, 30, 3000)),
        "both signs": rng.normal(0, 1, 2001),
        "crowded": 1e9 + rng.random(3000) * 1e-3,
        "mostly zero": np.append(np.zeros(1500), rng.random(1500)),
        "two values": np.repeat([-1e300, 1e300], 500),
        "constant": np.full(200, 5.0),
        "small": np.array([1.0, 2, 3, 10]),
        "single": np.array([7.0]),
    }
    records = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]
    df = spark.createDataFrame(
        [*records, ("small", None), ("only null", None)], "name string, number double"
    )
    probabilities = {
        "least": 0.0,
        "q25": 0.25,
        "median": 0.5,
        "q999": 0.999,
        "greatest": 1.0,
    }
    actual = {
        name: quantile_values
        for name, *quantile_values in quantiles.exact_quantiles(
            df, "number", probabilities, ["name"]
        ).collect()
    }
    expected = {
        name: np.quantile(values, list(probabilities.values())).tolist()
        for name, values in groups.items()
    }
    assert actual == {
        name: pytest.approx(values, rel=1e-15, abs=0)
        for name, values in expected.items()
    }
