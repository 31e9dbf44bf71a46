"""Jobs that run each corpus operator on a folder of Parquet tables.

- ``documents``: ``doc_id``, ``text``, ``lang`` and any additional columns.
- ``labels``: ``doc_id`` with binary ``quality`` and ``toxic`` labels for a subset of the documents.
- ``benchmark``: ``item_id`` and ``text`` of the items that must be excluded from training.
- ``pages``: ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, crc32, expr, length, sha2

from pullcast.llm.alignment import align_distinct_texts, compute_alignment_metrics
from pullcast.llm.bpe import encode_documents, load_bpe_vocabulary
from pullcast.llm.cross_entropy import cross_entropy_difference
from pullcast.llm.decontamination import flag_contaminated, find_unsearchable_items
from pullcast.llm.extraction import extract_main_text
from pullcast.llm.inputs import is_held_out, read_corpus, read_training_labels
from pullcast.llm.line_dedup import LineDedupRule, remove_common_lines
from pullcast.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from pullcast.llm.quality import evaluate_quality
from pullcast.llm.resampling import SamplingConfig, Features, sample_by_importance
from pullcast.llm.tables import materialize_lookup
from pullcast.llm.token_files import PlaneLayout, read_token_files, write_token_files
from pullcast.llm.token_pairs import load_tokenizer_pair
from pullcast.llm.toxicity import fit_toxicity, score_toxicity
from pullcast.llm.warc import read_archive, write_archive
from pullcast.llm.word_pieces import build_automaton, count_word_pieces, read_pieces
from pullcast.sources.reports import write_reports
from pullcast.workspace import resolve_output_folder


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity with a model trained on the labelled documents outside the holdout set."""
    docs = read_corpus(spark, folder, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, folder))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "n_toxic_windows",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_leaks(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Flag documents that contain a benchmark item, even with altered numbers, names or units.

    The ``unsearchable_items`` report lists the items that are too short to distinguish from chance matches.
    """
    benchmark = read_corpus(spark, folder, "benchmark")
    output = resolve_output_folder(spark, output, "benchmark_leaks")
    write_reports(
        spark,
        output,
        {"unsearchable_items": lambda: find_unsearchable_items(benchmark)},
    )
    return flag_contaminated(read_corpus(spark, folder, "documents"), benchmark)


def token_counts(
    spark: SparkSession, folder: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece tokenization."""
    return count_word_pieces(
        read_corpus(spark, folder, "documents"),
        build_automaton(read_pieces(vocabulary)),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's quality using word counts, repetition and per-language perplexity bounds."""
    return evaluate_quality(read_corpus(spark, folder, "documents")).drop("digest")


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_corpus(spark, folder, "documents")
    vocabulary = load_bpe_vocabulary(tokenizer)
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encode_documents(docs, vocabulary, packed=True, decode=True).select(
        "doc_id", "n_tokens", *digests
    )


def near_duplicates(
    spark: SparkSession, folder: str, *, percent: int = SimilarityConfig.percent
) -> DataFrame:
    """Assign each document the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(
        read_corpus(spark, folder, "documents"), SimilarityConfig(percent)
    )


def warc_archive(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return the record metadata."""
    archive_path = resolve_output_folder(spark, output, "warc_archive")
    write_archive(read_corpus(spark, folder, "pages"), archive_path)
    return read_archive(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_shards(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 0,
    planes: PlaneLayout = "byte",
) -> DataFrame:
    """Write all documents as compressed token ids, then read the files back and return each document's offset."""
    shards_path = resolve_output_folder(spark, output, "token_shards")
    write_token_files(
        read_corpus(spark, folder, "documents"), shards_path, tokenizer, end_id, planes
    )
    return read_token_files(spark, shards_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference, using documents labelled as high quality as the target set."""
    labels = (
        read_training_labels(spark, folder)
        .groupBy("doc_id")
        .agg(bool_and(col("quality") == 1).alias("is_good"))
    )
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        docs.join(materialize_lookup(labels.filter("is_good")), "doc_id", "left"),
        col("is_good"),
    )


def importance_draw(
    spark: SparkSession,
    folder: str,
    *,
    max_words: int = Features.max_words,
    buckets: int = Features.buckets,
    percent: int = SamplingConfig.percent,
    min_words: int = SamplingConfig.min_words,
    seed: int = SamplingConfig.seed,
) -> DataFrame:
    """Weight each document by its lexical similarity to the benchmark, and rank the sampled documents."""
    docs = read_corpus(spark, folder, "documents")
    target = read_corpus(spark, folder, "benchmark")
    sampled = sample_by_importance(
        docs,
        target,
        Features(max_words, buckets),
        SamplingConfig(percent, min_words, seed),
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def tokenizer_alignment(
    spark: SparkSession,
    folder: str,
    *,
    byte_level: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Align the output of two tokenizers for each document, and measure the corpus frequency of its alignment links."""
    docs = read_corpus(spark, folder, "documents")
    tokenizers = load_tokenizer_pair(byte_level, piece_model)
    groups_digest = expr("if(n_groups = 0, '', sha2(groups, 256))")
    aligned = (
        align_distinct_texts(docs, tokenizers)
        .withColumn("groups_sha256", groups_digest)
        .drop("groups")
    )
    metric_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return compute_alignment_metrics(docs, aligned, tokenizers).select(
        "doc_id", *metric_columns, "groups_sha256"
    )


def line_dedup(
    spark: SparkSession,
    folder: str,
    *,
    min_documents: int = LineDedupRule.min_documents,
    min_chars: int = LineDedupRule.min_chars,
) -> DataFrame:
    """Deduplicate lines across documents, and return each document's dropped line count and remaining text digest."""
    cleaned = remove_common_lines(
        read_corpus(spark, folder, "documents"), LineDedupRule(min_documents, min_chars)
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
