"""Read and write named tables, stored as a ``<name>.parquet`` or ``<name>.csv`` file or folder.

Jobs read and write the same layout, so one job's output folder can be the next job's input folder.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, date_format, lit, xxhash64

from pullcast.errors import InputError
from pullcast.functions.payloads import Fields
from pullcast.functions.text import NULL_MARKERS, quoted
from pullcast.functions.times import parse_utc
from pullcast.session import run_concurrently
from pullcast.sources import files
from pullcast.sources.csv_tables import normalize_column_name, read_csv
from pullcast.sources.layout import project_partition_path, write_project_partitions
from pullcast.sources.literals import create_small_df
from pullcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from pullcast.workspace import materialize

FORMATS = ("parquet", "csv")


def resolve_table_path(
    spark: SparkSession, folder: str, name: str, formats: Sequence[str] = FORMATS
) -> str:
    """Return the path of table ``name`` in ``folder``, using the first of ``formats`` that exists."""
    candidates = [f"{name}.{extension}" for extension in formats]
    for candidate in candidates:
        if files.exists(spark, f"{folder}/{candidate}"):
            return f"{folder}/{candidate}"
    if not files.exists(spark, folder):
        raise InputError(f"The input folder {folder} does not exist.")
    raise InputError(
        f"The table {name} is absent: {folder} holds no {' and no '.join(candidates)}."
    )


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    project: str | None = None,
    formats: Sequence[str] = FORMATS,
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read a table and cast it to its declared schema, optionally filtered to one project.

    If the table is partitioned by project, only the partition of ``project`` is listed and read. A table without
    a project column is assumed to belong to ``project``. In CSV, the strings in ``missing`` are read as null.
    """
    if name not in TABLE_SCHEMAS:
        raise InputError(
            f"Unknown table {name}. Choose one of: {', '.join(TABLE_SCHEMAS)}."
        )
    schema = TABLE_SCHEMAS[name]
    path = resolve_table_path(spark, folder, name, formats)
    if project is not None and files.exists(
        spark, project_partition_path(path, project)
    ):
        read_path = project_partition_path(path, project)
    else:
        read_path = path
    if path.endswith(".csv"):
        df = read_csv(spark, read_path, schema, missing)
    else:
        df = _read_parquet(spark, read_path, schema)
    if project is not None and "project" not in df.columns:
        df = df.withColumn("project", lit(project))
    df = _conform_to_schema(df, schema, path)
    return df if project is None else df.filter(col("project") == project)


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str], project: str | None = None
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files concurrently."""
    dfs = run_concurrently(
        spark, [partial(read_table, spark, folder, name, project) for name in names]
    )
    return dict(zip(names, dfs))


def write_by_project(rows: DataFrame, folder: str, name: str) -> None:
    """Write Parquet partitioned by project and sorted by number, overwriting only the partitions in ``rows``."""
    _require_same_columns(rows, f"{folder}/{name}.parquet")
    write_project_partitions(
        rows, f"{folder}/{name}.parquet", "number", format="parquet"
    )


def replace_table(
    rows: DataFrame, folder: str, name: str, project: str | None = None
) -> DataFrame:
    """Overwrite a partitioned Parquet table, or only its ``project`` partition, and read the new rows back.

    If computing or writing the rows fails, the existing data is left in place.
    """
    path = f"{folder}/{name}.parquet"
    if project is not None:
        _require_same_columns(rows, path)
    write_project_partitions(
        materialize(rows), path, "number", "table", project, format="parquet"
    )
    if project is None:
        return read_table_like(rows, folder, name)
    project_df = rows.sparkSession.read.schema(rows.drop("project").schema).parquet(
        project_partition_path(path, project)
    )
    return project_df.withColumn("project", lit(project)).select(*rows.columns)


def read_table_like(template_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with the schema and column order of ``template_df``."""
    with files.limit_listing_parallelism(template_df.sparkSession):
        stored_df = template_df.sparkSession.read.schema(template_df.schema).parquet(
            f"{folder}/{name}.parquet"
        )
    # Empty and null partition values share a folder name. Projects are never null, so restore the empty string.
    return stored_df.select(*template_df.columns).fillna({"project": ""})


def fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """Return a hash that changes whenever a file of the table is added, removed or rewritten. Reads only metadata."""
    with files.limit_listing_parallelism(spark):
        files_df = spark.read.load(
            resolve_table_path(spark, folder, name), format="binaryFile"
        )
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def _require_same_columns(rows: DataFrame, path: str) -> None:
    """Raise if ``rows`` and the existing table have different columns, to prevent schema drift across partitions."""
    if sample_file := files.exists(rows.sparkSession, path) and files.find_data_file(
        rows.sparkSession, path
    ):
        if mismatched_columns := {
            "project",
            *rows.sparkSession.read.parquet(sample_file).columns,
        } ^ set(rows.columns):
            raise InputError(
                f"The table at {path} is of another kind: the columns {', '.join(sorted(mismatched_columns))} differ."
                " Rebuild it for all projects, or choose another output folder."
            )


def _read_parquet(spark: SparkSession, path: str, schema: Fields) -> DataFrame:
    if files.find_data_file(spark, path) is None:
        return create_small_df(spark, [], to_ddl(schema))
    with files.limit_listing_parallelism(spark):
        df = spark.read.parquet(path)
    normalized_names = [normalize_column_name(column) for column in df.columns]
    return df if normalized_names == df.columns else df.toDF(*normalized_names)


def _conform_to_schema(rows: DataFrame, schema: Fields, path: str) -> DataFrame:
    """Cast the ``schema`` columns to their declared types and put them first. Extra columns follow unchanged."""
    actual_types = dict(rows.dtypes)
    if missing_columns := [name for name in schema if name not in actual_types]:
        raise InputError(
            f"The table at {path} lacks the columns: {', '.join(missing_columns)}."
        )
    for name, dtype in schema.items():
        if actual_types[name] == dtype:
            continue
        column = col(name)
        if actual_types[name] == "timestamp":
            column = date_format(column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        needs_utc_parsing = dtype == "timestamp_ntz" and actual_types[name] in (
            "string",
            "timestamp",
        )
        rows = rows.withColumn(
            name, parse_utc(column) if needs_utc_parsing else column.cast(dtype)
        )
    return rows.selectExpr(*map(quoted, {**schema, **actual_types}))
