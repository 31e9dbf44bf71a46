"""Model and project monitoring jobs: feature drift, calibration and pull request survival analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pullcast.operators import collection, monitoring, survival
from pullcast.plans import inputs
from pullcast.plans.evaluation import PER_MODEL
from pullcast.plans.inputs import PER_PROJECT, FeatureSource, load_feature_dataset
from pullcast.sources.schemas import PR_KEY
from pullcast.sources.tables import read_table
from pullcast.workspace import materialize

# A day, a week, a month and a year.
HORIZON_HOURS = (24.0, 168.0, 720.0, 8760.0)
CALIBRATION_BINS = 10


def feature_drift(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated"
) -> DataFrame:
    """Measure the drift of each merge feature between a project's training and test sets."""
    return monitoring.compute_drift(
        load_feature_dataset(
            spark, folder, inputs.MERGE_TASK, project, source, PER_PROJECT
        )
    )


def merge_calibration(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the observed merge rate per model and predicted probability bin.

    A model trained with balanced classes ranks well, but overestimates the probability of the minority class.
    """
    return monitoring.compute_calibration(
        read_table(spark, folder, "model_scores", project), PER_MODEL, bins
    )


def open_pr_survival(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    horizons: Sequence[float] = HORIZON_HOURS
) -> DataFrame:
    """Estimate the fraction of pull requests still open at each horizon, in hours, per crawled project.

    Open pull requests are included in the Kaplan-Meier estimate as right-censored observations.
    """
    pr_list = read_table(spark, folder, "pr_list", project)
    prs = collection.get_latest_versions(
        pr_list.select(*PR_KEY, "updated_at", "state", "created_at", "closed_at")
    )
    return survival.kaplan_meier_survival(
        survival.observed_lifetimes(materialize(prs)), PER_PROJECT, horizons
    )
