"""Pull request analytics on Spark: API archive ingestion, feature engineering, model training and evaluation."""

__version__ = "0.1.0"
