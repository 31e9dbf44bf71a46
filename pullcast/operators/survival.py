"""Survival analysis of time to close, treating open pull requests as right-censored (Kaplan and Meier 1958).

Statistics computed from closed pull requests alone underestimate a project's time to close.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    when,
)

from pullcast.functions.numbers import double_array
from pullcast.functions.times import hours_between
from pullcast.operators.history import is_finished
from pullcast.operators.joins import join_group_summary
from pullcast.operators.ordering import with_running_totals


def observed_lifetimes(prs: DataFrame) -> DataFrame:
    """Return ``project``, ``hours`` and ``has_closed`` for each finished or open pull request.

    ``prs`` must be deduplicated. Open pull requests are censored at their project's latest creation or update time.
    """
    last_seen = prs.groupBy("project").agg(
        F.max(greatest("created_at", "updated_at")).alias("last_seen_at")
    )
    observed = join_group_summary(
        prs.filter(is_finished() | (col("state") == "open")), last_seen, ["project"]
    )
    with_end_time = observed.withColumn(
        "ended_at", when(is_finished(), col("closed_at")).otherwise(col("last_seen_at"))
    )
    hours = hours_between("created_at", "ended_at").alias("hours")
    return with_end_time.select(
        "project", hours, is_finished().alias("has_closed")
    ).filter("hours IS NOT NULL")


def kaplan_meier_survival(
    lifetimes: DataFrame, by: Sequence[str], horizons: Sequence[float]
) -> DataFrame:
    """Return the closed count, the count still at risk and ``open_share`` for each group and horizon in hours.

    ``open_share`` is the product-limit estimate. A pull request closed exactly at the horizon counts as closed.
    Beyond the longest observed lifetime, the estimate stays at its last value.
    """
    event_counts = lifetimes.groupBy(*by, "hours").agg(
        count("*").alias("ends"), count_if("has_closed").alias("closes")
    )
    # In descending order of lifetime, the running total is the number at risk just before each event time.
    at_risk = with_running_totals(event_counts, by, [desc("hours")], ["ends"])
    per_horizon = at_risk.withColumn(
        "horizon_hours", explode(double_array(sorted(set(horizons))))
    )
    log_survival = "if(hours <= horizon_hours, coalesce(log1p(-closes / running_ends), double('-inf')), 0)"
    return per_horizon.groupBy(*by, "horizon_hours").agg(
        F.sum("ends").alias("pr_count"),
        expr("sum(if(hours <= horizon_hours, closes, 0)) AS closed_count"),
        expr("sum(if(hours > horizon_hours, ends, 0)) AS watched_longer"),
        expr(f"exp(sum({log_survival})) AS open_share"),
    )
