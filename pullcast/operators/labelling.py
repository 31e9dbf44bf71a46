"""Learning task configuration: row filtering, label creation and feature selection."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, log1p
from pyspark.sql.types import NumericType

from pullcast.errors import OptionError
from pullcast.functions.times import hours_to_close
from pullcast.operators.features import LAG_FEATURES
from pullcast.operators.joins import drop_index_columns

LagMode = Literal["none", "raw", "log", "both"]

MAX_HOURS = 1000.0
ID_COLUMNS = ("number", "author_id", "project_id")
TTC_LABELS = ("ttc_hours", "log_ttc_hours")


@dataclass(frozen=True)
class TaskConfig:
    """Settings for turning a table of pull requests into a learning task.

    A time-to-close task uses the rows that closed within 0 to ``max_hours`` hours; None or 0 disables the upper
    limit. A merge task uses the rows with a known outcome. ``lags`` selects the representation of the two activity
    lags, ``boolean_features`` includes booleans as 0/1 features, and ``exclude`` lists columns not to use as features.
    """

    predicts_merge: bool = False
    predicts_ttc: bool = False
    max_hours: float | None = MAX_HOURS
    lags: LagMode = "none"
    boolean_features: bool = False
    exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.lags not in ("none", "raw", "log", "both"):
            raise OptionError(
                f"The lags must be none, raw, log or both, not {self.lags!r}."
            )

    @property
    def labels(self) -> tuple[str, ...]:
        return (("merged",) if self.predicts_merge else ()) + (
            TTC_LABELS if self.predicts_ttc else ()
        )


def build_labelled_rows(prs_df: DataFrame, config: TaskConfig) -> DataFrame:
    """Filter ``prs_df`` to the rows valid for the task, with the configured labels and lag features."""
    df = drop_index_columns(prs_df)
    if config.predicts_ttc:
        df = with_time_to_close(df, config.max_hours)
    if config.predicts_merge:
        df = df.filter("merged IS NOT NULL").withColumn(
            "merged", col("merged").cast("int")
        )
    if config.lags in ("log", "both"):
        df = with_log_lags(df)
    if config.lags in ("log", "none"):
        df = df.drop(*LAG_FEATURES)
    return cast_booleans_to_int(df) if config.boolean_features else df


def get_feature_names(df: DataFrame, config: TaskConfig = TaskConfig()) -> list[str]:
    """Return the numeric column names in schema order, except for IDs, labels and ``config.exclude``."""
    excluded_cols = {*ID_COLUMNS, *TTC_LABELS, *config.labels, *config.exclude}
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in excluded_cols]


def with_time_to_close(prs_df: DataFrame, max_hours: float | None = None) -> DataFrame:
    """Add ``ttc_hours`` and ln(1 + ttc_hours). Rows with a null or out-of-range value are dropped, never clipped."""
    valid_df = prs_df.withColumn("ttc_hours", hours_to_close()).filter(
        _is_closed_within(col("ttc_hours"), max_hours)
    )
    return valid_df.withColumn("log_ttc_hours", log1p("ttc_hours"))


def with_log_lags(df: DataFrame) -> DataFrame:
    """Add ln(1 + lag) for both lags to compress their long tails. The result is null for lags of -1 or less."""
    return df.withColumns({f"log_{lag}": log1p(lag) for lag in LAG_FEATURES})


def cast_booleans_to_int(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: df[name].cast("int") for name, dtype in df.dtypes if dtype == "boolean"}
    )


def ttc_filter_funnel(
    prs_df: DataFrame, max_hours: float | None = MAX_HOURS
) -> DataFrame:
    """Count each project's total rows and the rows that pass each filter in ``with_time_to_close``."""
    hours = col("ttc_hours")
    return (
        prs_df.withColumn("ttc_hours", hours_to_close())
        .groupBy("project")
        .agg(
            count("*").alias("joined_rows"),
            count(hours).alias("timed_rows"),
            count_if(_is_closed_within(hours, None)).alias("nonnegative_rows"),
            count_if(_is_closed_within(hours, max_hours)).alias("capped_rows"),
        )
    )


def _is_closed_within(hours: Column, max_hours: float | None) -> Column:
    return hours.between(0, max_hours) if max_hours else hours >= 0
