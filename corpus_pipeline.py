"""Corpus pipeline: filter out toxic, low-quality, duplicate and contaminated documents, then tokenize the rest.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. The filters preserve all
input columns, regardless of name. Null and empty texts are dropped in the quality stage and duplicate rows in the
near-duplicate stage. Null ids and languages are passed through. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from pullcast.llm.bpe import encode_documents, load_bpe_vocabulary
from pullcast.llm.decontamination import filter_contaminated
from pullcast.llm.inputs import read_corpus, read_training_labels
from pullcast.llm.near_duplicates import without_near_duplicates
from pullcast.llm.quality import filter_low_quality
from pullcast.llm.toxicity import fit_toxicity, filter_toxic
from pullcast.session import build_session
from pullcast.sources import files
from pullcast.sources.publishing import staged
from pullcast.sources.tables import fingerprint
from pullcast.workspace import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the input folder's labelled documents and keep documents scoring below 0.5."""
    return filter_toxic(
        docs,
        fit_toxicity(
            read_corpus(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
        ),
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the heuristic rules and the per-language word and structure thresholds."""
    return filter_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return filter_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded text."""
    encoded_df = encode_documents(docs, load_bpe_vocabulary(), decode=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes its result under ``output``, where the next one reads it.

    Interrupted runs are resumable: a stage is skipped if it already completed on identical input files.
    """
    output = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    lineage = " ".join(
        fingerprint(spark, sf_dir, table)
        for table in ("documents", "labels", "benchmark")
    )
    for name, stage in STAGES:
        path = f"{output}/{name}.parquet"
        if files.read_marker(spark, f"{path}/_origin") != lineage:
            with staged(spark, path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
                files.write_marker(spark, f"{staging_path}/_origin", lineage)
        docs = spark.read.parquet(path)
        lineage = f"{lineage} {name}"
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder that holds the input tables")
    parser.add_argument("output", help="the folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
