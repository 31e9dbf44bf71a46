"""Integration tests for the jobs and the pipeline on the provided corpus."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from pullcast.llm import jobs, jobs_sql
from pullcast.llm.quality import COUNTS
from tests.brute_force import roc_area
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, sorted_rows, make_edge_case_rows, set_phrases


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(query))


def contains_benchmark_item(folder: str, texts: pd.Series) -> pd.Series:
    items = table(folder, "benchmark").text.tolist()
    return texts.map(lambda text: any(item in text for item in items))


def test_near_duplicates_match_reference_sql(spark, medium_folder):
    assert_same_rows(
        jobs.near_duplicates(spark, medium_folder),
        run_sql(medium_folder, jobs_sql.NEAR_DUPLICATES),
    )


def test_warc_archive_matches_reference_sql(spark, medium_folder):
    assert_same_rows(
        jobs.warc_archive(spark, medium_folder),
        run_sql(medium_folder, jobs_sql.WARC_ARCHIVE),
    )


def test_quality_counts_match_reference_sql_and_verdicts_match_labels(
    spark, medium_folder
):
    actual = jobs.quality_verdicts(spark, medium_folder).toArrow()
    assert_same_rows(
        actual.select(["doc_id", *COUNTS, "base_failed"]),
        run_sql(medium_folder, jobs_sql.QUALITY_COUNTS),
    )
    labelled = (
        actual.to_pandas()
        .merge(table(medium_folder, "labels"))
        .query("not base_failed")
    )
    keep_rate = labelled.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_predicts_toxicity_for_held_out_rows_without_label_leakage(
    spark, medium_folder, tmp_path
):
    labels = table(medium_folder, "labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    scores = jobs.toxicity_scores(spark, medium_folder).toArrow()
    test_set = scores.to_pandas().query("held_out").merge(labels)
    assert set(test_set.doc_id) == set(labels.doc_id[held_out])
    assert (
        roc_area(test_set.toxic, test_set.score) > 0.8
        and (test_set.toxic == test_set.predicted).mean() > 0.95
    )

    labels.assign(toxic=labels.toxic ^ held_out).to_parquet(tmp_path / "labels.parquet")
    table(medium_folder, "documents").to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), scores)


def test_main_texts_match_article_blocks(spark, medium_folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page_id, url, extract_article(page))
        for page_id, url, page in table(medium_folder, "pages").values
    ]
    assert sorted(jobs.main_texts(spark, medium_folder).collect()) == [
        (*row, len(row[2])) for row in expected
    ]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_folder):
    result = (
        jobs.benchmark_leaks(spark, medium_folder)
        .toPandas()
        .merge(table(medium_folder, "documents"))
    )
    assert result.contaminated.any() and result.contaminated.equals(
        contains_benchmark_item(medium_folder, result.text)
    )


def test_token_digests_match_reference_tokenizer(spark, library, small_folder):
    docs = table(small_folder, "documents").sort_values("doc_id")
    expected_round_trip = []
    expected_shards = []
    offset = 0
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids[:-1], text.encode())
        )
        expected_round_trip.append((doc_id, len(ids) - 1, *digests))
        expected_shards.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(jobs.bpe_round_trip(spark, small_folder).collect())
        == expected_round_trip
    )
    assert sorted(jobs.token_shards(spark, small_folder).collect()) == expected_shards
    assert jobs.token_counts(spark, small_folder).where(
        "n_tokens >= n_words AND n_words > 0"
    ).count() == len(docs)


def test_high_quality_documents_score_closer_to_target(spark, medium_folder):
    result = (
        jobs.target_likeness(spark, medium_folder)
        .toPandas()
        .merge(table(medium_folder, "labels"))
    )
    assert roc_area(result.quality, -result.score) > 0.9


def test_quality_stage_drops_text_with_shuffled_rare_words(spark, tmp_path):
    docs = documents(
        spark, [(seed, set_phrases(seed, jumbled=seed == 150)) for seed in range(151)]
    )
    filtered_docs = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in filtered_docs.collect()) == list(range(150))


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, library, medium_folder, tmp_path
):
    result = corpus_pipeline.run(spark, medium_folder, str(tmp_path)).toPandas()
    docs = table(medium_folder, "documents")
    stage_dfs = [
        docs,
        *(table(str(tmp_path), name) for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    for before, after in zip(stage_dfs, stage_dfs[1:]):
        assert list(after.columns) == list(docs.columns)
        assert 0.75 * len(before) < len(after.merge(before)) == len(after) < len(before)
    assert (
        stage_dfs[-1].text.is_unique
        and not contains_benchmark_item(medium_folder, stage_dfs[-1].text).any()
    )
    decoded = {
        doc_id: library.decode(ids)
        for doc_id, ids in zip(result.doc_id, result.token_ids)
    }
    assert decoded == dict(zip(stage_dfs[-1].doc_id, stage_dfs[-1].text))


def test_failed_pipeline_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def make_stage(name: str):
        def drop_one_doc(spark, docs, folder):
            started_stages.append(name)
            return docs.where(
                f"doc_id != {name} AND assert_true({len(started_stages)} != 2, 'made-up failure') IS NULL"
            )

        return name, drop_one_doc

    def write_input(num_rows: int) -> None:
        for name in ("documents", "labels", "benchmark"):
            pd.DataFrame({"doc_id": range(num_rows)}).to_parquet(
                tmp_path / f"{name}.parquet"
            )

    def run_pipeline() -> list[int]:
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        )

    started_stages: list[str] = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "012")))
    write_input(4)
    with pytest.raises(PySparkException, match="made-up failure"):
        run_pipeline()
    assert (run_pipeline(), run_pipeline(), "".join(started_stages)) == (
        [3],
        [3],
        "0112",
    )
    write_input(5)
    assert (run_pipeline(), "".join(started_stages)) == ([3, 4], "0112012")


@pytest.mark.parametrize(
    "rows, kept",
    [(make_edge_case_rows(), [12, 50, 51, 51, None]), ([], [])],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows, kept):
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(NULL) AS quality", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.selectExpr("doc_id AS item_id", "string(NULL) AS text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted_rows(result.select("doc_id")) == [(doc_id,) for doc_id in kept]
    assert (
        spark.read.parquet(f"{tmp_path}/out/decontamination.parquet").columns
        == docs.columns
    )
