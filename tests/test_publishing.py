import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import expr

from pullcast.models.saved_network import save_model
from pullcast.sources import files
from pullcast.sources.csv_tables import write_csv
from pullcast.sources.publishing import staged
from pullcast.sources.reports import read_reports, write_reports
from pullcast.sources.tables import replace_table, write_by_project

WRITERS = {
    "csv table": lambda df, output_dir: write_csv(
        df, f"{output_dir}/table.csv", "table"
    ),
    "csv projects": lambda df, output_dir: write_csv(df, f"{output_dir}/table.csv"),
    "csv one project": lambda df, output_dir: write_csv(
        df.filter("project = 'a'"), f"{output_dir}/table.csv", "table", "a"
    ),
    "parquet table": lambda df, output_dir: replace_table(df, output_dir, "table"),
    "parquet projects": lambda df, output_dir: write_by_project(
        df, output_dir, "table"
    ),
    "parquet one project": lambda df, output_dir: replace_table(
        df.filter("project = 'a'"), output_dir, "table", "a"
    ),
}


def version(spark, name: str) -> DataFrame:
    return spark.range(400).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS project", "id AS number", f"'{name}' AS version"
    )


def make_failing_version(spark) -> DataFrame:
    return version(spark, "failed").filter(
        "assert_true(number != 398, 'made-up disk failure') IS NULL"
    )


@pytest.mark.parametrize("kind", WRITERS)
def test_failed_write_task_leaves_previous_table_readable(
    spark, tmp_path, monkeypatch, kind
):
    def read_version_counts() -> list[tuple]:
        file_format = kind.split()[0]
        return (
            spark.read.load(f"{tmp_path}/table.{file_format}", file_format, header=True)
            .groupBy("version")
            .count()
        )

    def make_failing_writer(df: DataFrame) -> DataFrameWriter:
        # spark_partition_id() prevents predicate pushdown below the shuffle, so the failure occurs in a write task.
        failing_predicate = expr(
            "assert_true(number != 398 OR spark_partition_id() < 0, 'made-up disk failure') IS NULL"
        )
        return DataFrameWriter(df.filter(failing_predicate))

    write = WRITERS[kind]
    expected_count = 200 if "one" in kind else 400
    old_df = version(spark, "old")
    write(old_df, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up disk failure"
    ):
        patch.setattr(type(old_df), "write", property(make_failing_writer))
        write(version(spark, "failed"), str(tmp_path))
    assert read_version_counts().collect() == [("old", expected_count)]
    write(version(spark, "new"), str(tmp_path))
    assert read_version_counts().collect() == [("new", expected_count)]


def test_failed_report_write_preserves_previous_version(spark, tmp_path):
    def read_version_counts() -> dict[str, list]:
        return {
            name: df.groupBy("version").count().collect()
            for name, df in read_reports(spark, output_dir).items()
        }

    output_dir = str(tmp_path)
    write_reports(spark, output_dir, {"sizes": lambda: version(spark, "old")})
    with pytest.raises(PySparkException, match="made-up disk failure"):
        write_reports(spark, output_dir, {"sizes": lambda: make_failing_version(spark)})
    assert read_version_counts() == {"sizes": [("old", 400)]}
    write_reports(spark, output_dir, {"sizes": lambda: version(spark, "new")})
    assert read_version_counts() == {"sizes": [("new", 400)]}


def test_new_weights_are_not_published_if_statistics_write_fails(spark, tmp_path):
    def read_versions() -> list[str]:
        paths = (
            f"{tmp_path}/model_{name}.parquet" for name in ("weights", "statistics")
        )
        return [spark.read.parquet(path).first().version for path in paths]

    old_df = version(spark, "old")
    new_df = version(spark, "new")
    save_model(str(tmp_path), {"model_weights": old_df}, old_df)
    with pytest.raises(PySparkException, match="made-up disk failure"):
        save_model(
            str(tmp_path), {"model_weights": new_df}, make_failing_version(spark)
        )
    assert read_versions() == ["old", "old"]
    save_model(str(tmp_path), {"model_weights": new_df}, new_df)
    assert read_versions() == ["new", "new"]


def test_table_can_be_overwritten_from_itself_and_previous_version_is_backed_up(
    spark, tmp_path
):
    path = f"{tmp_path}/table.csv"
    write_csv(version(spark, "old"), path, "table")
    write_csv(spark.read.csv(path, header=True).filter("project = 'b'"), path, "table")
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert [
        spark.read.csv(str(table_path), header=True).count()
        for table_path in (backup_path, path)
    ] == [400, 200]


def test_previous_directory_is_restored_if_staging_directory_cannot_be_moved(
    spark, tmp_path
):
    files.write_marker(spark, f"{tmp_path}/table/note", "old")
    with pytest.raises(Exception, match="does not exist|Cannot move"), staged(
        spark, f"{tmp_path}/table"
    ) as staging_path:
        assert not files.exists(spark, staging_path)
    assert files.read_marker(spark, f"{tmp_path}/table/note") == "old"
