"""Prepare pull requests for model training: label, split, impute and standardize.

``by`` sets the grouping columns throughout. With ``["project"]``, each project is prepared independently in a
single pass; with no columns, all projects are pooled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from pullcast.errors import InputError
from pullcast.functions.numbers import finite_or_null
from pullcast.functions.text import quoted
from pullcast.operators.joins import join_group_summary
from pullcast.operators.labelling import (
    TaskConfig,
    get_feature_names,
    build_labelled_rows,
)
from pullcast.operators.ordering import GROUP_ROWS
from pullcast.operators.quantiles import MAX_CELLS, quantiles_of_sized_groups
from pullcast.operators.splitting import chronological_split, get_train_rows
from pullcast.sources.literals import create_small_df
from pullcast.sources.schemas import PR_KEY

STATISTICS_SCHEMA = "position int, feature string, missing_count bigint, median_value double, train_mean double, train_scale double"


@dataclass(frozen=True)
class Dataset:
    """Labelled, ranked and split ``rows`` whose ``features`` are doubles that may still contain nulls.

    By default, the imputation medians are computed over both train and test rows. Set ``medians_from_train``
    to exclude the test rows.
    """

    rows: DataFrame
    features: Sequence[str]
    labels: Sequence[str]
    by: Sequence[str] = ()
    medians_from_train: bool = False
    has_gaps: bool = True

    @cached_property
    def size(self) -> Row:
        """``group_rows`` and ``train_rows`` of the largest group, or of the whole dataset when pooled."""
        sizes = self.rows.select(GROUP_ROWS, "train_rows")
        largest = sizes.orderBy(desc(GROUP_ROWS)) if self.by else sizes
        return largest.first() or Row(group_rows=0, train_rows=0)

    @cached_property
    def statistics(self) -> DataFrame:
        """Missing count, exact median, and mean and scale of the imputed train values, per group and feature."""
        fitted = _fit_statistics(self)
        if self.by:
            return fitted
        default_stats = [
            (position, name, 0, 0.0, None, None)
            for position, name in enumerate(self.features)
        ]
        return create_small_df(
            self.rows.sparkSession,
            sorted(fitted.collect()) or default_stats,
            STATISTICS_SCHEMA,
        )

    @cached_property
    def filled(self) -> DataFrame:
        """The median-imputed rows of all groups that have train rows."""
        return apply_statistics(
            self.rows, self.features, self.statistics, self.by, scale=False
        )

    @cached_property
    def scaled(self) -> DataFrame:
        """``filled``, with every feature standardized to zero mean and unit variance on the train rows."""
        return apply_statistics(self.rows, self.features, self.statistics, self.by)

    @property
    def keys(self) -> list[str]:
        """The row key columns, followed by the remaining pull request key columns."""
        return [*self.by, "time_rank", *(key for key in PR_KEY if key not in self.by)]

    def as_table(self, scale: bool = True) -> DataFrame:
        """Return the key, split, label and feature columns, in that order."""
        df = self.scaled if scale else self.filled
        return df.selectExpr(
            *self.keys, "split", *self.labels, *map(quoted, self.features)
        )


def prepare_dataset(
    table: DataFrame,
    config: TaskConfig,
    by: Sequence[str] = (),
    medians_from_train: bool = False,
    extra_cols: Sequence[str] = (),
) -> Dataset:
    """Label and split ``table``, passing ``extra_cols`` through.

    The result is checkpointed, so later passes do not recompute its joins.
    """
    df = build_labelled_rows(table, config)
    features = get_feature_names(df, config)
    if not features:
        raise InputError("No numeric column is left to serve as a feature.")
    df = df.select(
        *PR_KEY, "created_at", *extra_cols, *config.labels, *map(quoted, features)
    )
    df = nullify_non_finite(df, features)
    # Break ties between rows with the same key by hashing their features, so the ranking is deterministic.
    df = df.withColumn("_values", xxhash64(*map(quoted, features)))
    split_df = chronological_split(df, by, tie_breakers=[*config.labels, "_values"])
    return Dataset(
        split_df.drop("_values"), features, config.labels, tuple(by), medians_from_train
    )


def nullify_non_finite(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast ``features`` to double and replace NaN and infinite values with null."""
    return df.withColumns({name: finite_or_null(name) for name in features})


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot ``features`` to long format: ``id_cols``, the feature's ``position`` and its finite or null ``value``."""
    values = expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")
    long_df = df.select(*id_cols, posexplode(values).alias("position", "value"))
    return long_df.withColumn("value", finite_or_null("value"))


def feature_at_position(features: Sequence[str]) -> Column:
    """Map a ``position`` from ``unpivot_features`` to its feature name. Grouping by position first is cheaper."""
    return lit(list(features))[col("position")].alias("feature")


def apply_statistics(
    df: DataFrame,
    features: Sequence[str],
    statistics: DataFrame,
    by: Sequence[str] = (),
    scale: bool = True,
) -> DataFrame:
    """Impute ``features`` using the fitted ``statistics``, and standardize them if ``scale`` is true."""
    select_exprs = {name: quoted(name) for name in df.columns}
    for position, name in enumerate(features):
        value = f"coalesce({quoted(name)}, _medians[{position}])"
        if scale:
            value = f"({value} - _means[{position}]) / _scales[{position}]"
        select_exprs[name] = f"{value} AS {quoted(name)}"
    return join_group_summary(
        df, _collect_statistics_by_group(statistics, by), by
    ).selectExpr(*select_exprs.values())


def with_polynomial_features(dataset: Dataset) -> Dataset:
    """Add a product feature ``a__b`` for every pair of imputed, unscaled features, including squares."""
    products = {
        f"{left}__{right}": f"{quoted(left)} * {quoted(right)}"
        for left, right in combinations_with_replacement(dataset.features, 2)
    }
    df = dataset.filled.selectExpr(
        "*", *(f"{product} AS {quoted(name)}" for name, product in products.items())
    )
    return replace(
        dataset, rows=df, features=[*dataset.features, *products], has_gaps=False
    )


def with_balanced_weights(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``weight`` that gives each observed class the same total, and the number of observed ``classes``."""
    counts = train_df.groupBy(*by).agg(
        count("*").alias("_rows"), F.sum("merged").alias("_merged_rows")
    )
    counts = counts.withColumn("classes", expr("if(_merged_rows IN (0, _rows), 1, 2)"))
    weight = expr(
        "_rows / (classes * if(merged = 1, _merged_rows, _rows - _merged_rows))"
    )
    return (
        join_group_summary(train_df, counts, by)
        .withColumn("weight", weight)
        .drop("_rows", "_merged_rows")
    )


def class_balance(df: DataFrame) -> DataFrame:
    """Return the count and share of each class per split, along with the majority-class baseline accuracy."""
    counts = df.groupBy("split", "merged").agg(count("*").alias("row_count"))
    split_window = Window.partitionBy("split")
    total = F.sum("row_count").over(split_window)
    return counts.withColumns(
        {
            "class_share": col("row_count") / total,
            "majority_baseline": F.max("row_count").over(split_window) / total,
        }
    )


def missing_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the missing and total row counts for each feature that has null, NaN or infinite values."""
    counts = (
        unpivot_features(df, features, *by)
        .groupBy(*by, "position")
        .agg(
            count_if(col("value").isNull()).alias("missing_count"),
            count("*").alias("row_count"),
        )
    )
    return counts.filter("missing_count > 0").select(
        *by, feature_at_position(features), "missing_count", "row_count"
    )


def require_train_rows(dataset: Dataset) -> None:
    if not dataset.size.train_rows:
        raise InputError(
            f"A model needs at least two usable rows, but there are {dataset.size.group_rows}."
        )


def has_both_classes(dataset: Dataset) -> bool:
    return tuple(
        get_train_rows(dataset.rows).agg(F.min("merged"), F.max("merged")).first()
    ) == (0, 1)


def require_both_classes(dataset: Dataset) -> None:
    if not has_both_classes(dataset):
        raise InputError(
            "The train rows must hold both merged and unmerged pull requests."
        )


def _collect_statistics_by_group(statistics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect the statistics of each group that has train rows into arrays in feature order."""
    fitted = statistics.filter("train_mean IS NOT NULL")
    columns = ("position", "median_value", "train_mean", "train_scale")
    if by:
        arrays = fitted.groupBy(*by).agg(
            sort_array(collect_list(struct(*columns))).alias("each")
        )
        return arrays.selectExpr(
            *by,
            "each.median_value AS _medians",
            "each.train_mean AS _means",
            "each.train_scale AS _scales",
        )
    arrays = list(zip(*sorted(fitted.select(*columns).collect())))[1:]
    schema = "_medians array<double>, _means array<double>, _scales array<double>"
    return create_small_df(statistics.sparkSession, [arrays] if arrays else [], schema)


def _fit_statistics(dataset: Dataset) -> DataFrame:
    """Compute the imputation medians and the scaling statistics in independent passes.

    The imputed train values are a mixture of the observed values and copies of the median. Their mean and variance
    can be derived from the moments of the observed values, so the moments pass does not wait for the medians.
    """
    keys = [*dataset.by, "position"]
    is_train = expr("split = 'train' AS is_train")
    values = unpivot_features(
        dataset.rows, dataset.features, *dataset.by, GROUP_ROWS, is_train
    )
    values = values.withColumn("train_value", expr("if(is_train, value, NULL)"))
    moments = values.groupBy(*keys).agg(
        expr("count_if(value IS NULL) AS missing_count"),
        expr("1 - try_divide(count(train_value), count_if(is_train)) AS gap_share"),
        expr("coalesce(avg(train_value), 0) AS mean"),
        expr("coalesce(var_pop(train_value), 0) AS variance"),
        expr("min(train_value) AS lowest"),
        expr("max(train_value) AS highest"),
    )
    if dataset.has_gaps:
        is_large = (
            col(GROUP_ROWS) > MAX_CELLS if dataset.size.group_rows > MAX_CELLS else None
        )
        value_col = "train_value" if dataset.medians_from_train else "value"
        medians = quantiles_of_sized_groups(
            values, value_col, {"median": 0.5}, keys, is_large
        )
        fitted = moments.join(medians, keys, "left")
    else:
        fitted = moments.withColumn("median", lit(0.0))

    imputed_stats = fitted.selectExpr(
        "*",
        "coalesce(median, 0) AS median_value",
        "if(gap_share > 0, median_value, NULL) AS filler",
        "if(least(lowest, filler) = greatest(highest, filler), least(lowest, filler), NULL) AS constant",
        "sqrt((1 - gap_share) * (variance + gap_share * pow(median_value - mean, 2))) AS deviation",
    )
    return imputed_stats.select(
        *keys,
        feature_at_position(dataset.features),
        "missing_count",
        "median_value",
        expr(
            "coalesce(constant, mean + gap_share * (median_value - mean)) AS train_mean"
        ),
        expr("if(constant IS NOT NULL OR deviation = 0, 1, deviation) AS train_scale"),
    )
