"""Read and write UTF-8 CSV with headers, preserving line breaks, quotes, backslashes and surrounding whitespace."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    inline,
    left,
    length,
    lit,
    lower,
    nullif,
    raise_error,
    translate,
    when,
)

from pullcast.functions.payloads import Fields
from pullcast.functions.text import NULL_MARKERS, literal, null_if_missing, quoted
from pullcast.functions.times import format_iso_timestamp, parse_utc
from pullcast.sources import csv_ranges, files
from pullcast.sources.layout import OverwriteScope, write_project_partitions
from pullcast.sources.literals import create_small_df
from pullcast.sources.schemas import to_ddl

# Setting lineSep stops Spark from normalizing line breaks inside quoted fields. Setting both escape
# options stops it from treating a backslash or NUL as an escape character.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_PRESERVE_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

# Rules for normalizing headers such as "user/login" and "Unnamed: 0" into column names.
_CHARS_TO_UNDERSCORE = "/ "
_CHARS_TO_DROP = ":\r\ufeff"
_UNNAMED_COLUMN_PATTERN = re.compile(r"_c\d+")


def normalize_column_name(raw_name: str) -> str:
    """Convert a CSV column header to lower snake case."""
    return raw_name.translate(
        str.maketrans(
            _CHARS_TO_UNDERSCORE, "_" * len(_CHARS_TO_UNDERSCORE), _CHARS_TO_DROP
        )
    ).lower()


def write_csv(
    rows: DataFrame,
    path: str,
    replace: OverwriteScope = "projects",
    project: str | None = None,
) -> None:
    """Write ``rows`` as CSV partitioned by project. See ``write_project_partitions`` for the overwrite behavior."""
    formatted_timestamps = {
        name: format_iso_timestamp(rows[name])
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    _write(rows.withColumns(formatted_timestamps), path, replace, project, header=True)


def write_empty_csv(
    projects_df: DataFrame, columns: Sequence[str], path: str, are_new_partitions: bool
) -> None:
    """Write a header-only CSV file for each project, overwriting its partition unless ``are_new_partitions``."""
    header_literals = [lit(name).alias(name) for name in columns if name != "project"]
    _write(
        projects_df.select("project", *header_literals),
        path,
        "nothing" if are_new_partitions else "projects",
        None,
        header=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Fields,
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Load CSV files and cast their columns to the types declared in ``columns``.

    Empty strings and values in ``missing`` become null, except in ``project``, which is never null.

    Files with LF and CRLF line endings are read in a single scan: rows are split on LF, and a trailing
    CR is treated as part of a CRLF line ending. The last column must therefore not contain free text
    that ends in a bare CR.

    All files must have the same header. A mismatch fails the read regardless of which columns are selected,
    as does a value of the wrong type in a column that is used. Undeclared columns require one extra scan
    to infer their types.
    """
    sample_file = files.find_data_file(spark, path)
    if sample_file is None:
        return create_small_df(spark, [], to_ddl(columns))
    with files.limit_listing_parallelism(spark):
        raw_df = _read_as_text(spark, path, sample_file, columns, missing)
    project_col = expr("coalesce(project, '')")
    raw_df = raw_df.withColumns(
        {
            name: project_col if name == "project" else null_if_missing(name, missing)
            for name in raw_df.columns
        }
    )
    dtypes = {name: dtype for name, dtype in columns.items() if name in raw_df.columns}
    dtypes.update(
        _infer_column_types(
            raw_df, [name for name in raw_df.columns if name not in columns]
        )
    )
    return raw_df.select(
        *(_cast_or_raise(name, dtype).alias(name) for name, dtype in dtypes.items())
    )


def _read_as_text(
    spark: SparkSession,
    path: str,
    sample_file: str,
    columns: Fields,
    missing: Sequence[str],
) -> DataFrame:
    """Read the columns in the header of ``sample_file`` as strings, plus ``project`` if it is a partition column."""
    raw_names = spark.read.csv(sample_file, header=True, escape='"').columns
    # Spark names unnamed columns by position. An unnamed first column is the row index of an export.
    names = [
        "unnamed_0" if raw_name == "_c0" else normalize_column_name(raw_name)
        for raw_name in raw_names
    ]
    partition_columns = (
        ["project"]
        if "project" not in names
        and sample_file.count("/project=") > path.count("/project=")
        else []
    )
    df = _read_raw_fields(spark, path, names, partition_columns)
    df = df.withColumn(names[-1], _strip_trailing_cr(col(quoted(names[-1]))))

    # Spark's header validation would treat LF and CRLF headers as different, so headers are read as data. A row with a
    # non-numeric value in an integer column must be a header. The check is a filter, so column pruning cannot skip it.
    named_columns = [
        name
        for name, raw_name in zip(names, raw_names)
        if not _UNNAMED_COLUMN_PATTERN.fullmatch(raw_name)
    ]
    is_header = _is_header_row(named_columns)
    int_columns = [
        name for name in named_columns if columns.get(name) in ("bigint", "int")
    ]
    if not int_columns:
        return df.filter(~is_header)
    check_col = col(quoted(int_columns[0]))
    fields = array(*map(quoted, names))
    is_non_numeric = (
        null_if_missing(int_columns[0], missing).isNotNull()
        & check_col.try_cast("double").isNull()
    )
    is_misaligned_header = check_col.isNull() & array_contains(
        array_compact(fields), raw_names[names.index(int_columns[0])]
    )
    error_message = concat(
        lit(
            f"The CSV column {int_columns[0]} must hold {columns[int_columns[0]]} values but has: "
        ),
        coalesce(check_col, lit("nothing")),
        lit(". Do all files have the same header?"),
    )
    return df.filter(
        when(~(is_non_numeric | is_misaligned_header), True)
        .when(is_header, False)
        .otherwise(raise_error(error_message))
    )


def _read_raw_fields(
    spark: SparkSession, path: str, names: list[str], partition_columns: list[str]
) -> DataFrame:
    """Read all rows, including headers. Each small file is read by one task, and large files are split across tasks."""
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, to_ddl(dict.fromkeys(names + partition_columns, "string")), multiLine=True
    )
    range_bytes = csv_ranges.get_range_size(df, path)
    records_df = range_bytes and csv_ranges.read_large_file_records(
        spark, path, range_bytes, by_project=bool(partition_columns)
    )
    if records_df is None:
        return df
    fields = from_csv(
        "record",
        to_ddl(dict.fromkeys(names, "string")),
        {**CSV_OPTIONS, "multiLine": "true"},
    )
    # Wrapping from_csv in a generator parses each record once, however many fields are selected or filtered on.
    parsed_df = records_df.select(inline(array(fields)), *partition_columns)
    return df.filter(col("_metadata.file_size") <= range_bytes).union(parsed_df)


def _infer_column_types(raw_df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer double for numeric columns, boolean for true/false columns and string for all others."""

    def infer_type_sql(column: str) -> str:
        return f"""CASE WHEN count({column}) = count(try_cast({column} AS double)) THEN 'double'
                        WHEN every(lower({column}) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END"""

    return (
        dict(
            zip(
                names,
                raw_df.selectExpr(
                    *(infer_type_sql(quoted(name)) for name in names)
                ).first(),
            )
        )
        if names
        else {}
    )


def _write(
    rows: DataFrame,
    path: str,
    replace: OverwriteScope,
    project: str | None,
    header: bool,
) -> None:
    sort_column = quoted(next(name for name in rows.columns if name != "project"))
    write_project_partitions(
        rows,
        path,
        sort_column,
        replace,
        project,
        format="csv",
        header=header,
        **CSV_OPTIONS,
        **_PRESERVE_TEXT_OPTIONS,
    )


def _strip_trailing_cr(last_field: Column) -> Column:
    stripped = nullif(left(last_field, length(last_field) - 1), lit(""))
    return when(last_field.endswith("\r"), stripped).otherwise(last_field)


def _is_header_row(names: Sequence[str]) -> Column:
    row_text = concat_ws(",", *map(quoted, names))
    return lower(
        translate(
            row_text,
            _CHARS_TO_UNDERSCORE + _CHARS_TO_DROP,
            "_" * len(_CHARS_TO_UNDERSCORE),
        )
    ) == ",".join(names)


def _cast_or_raise(name: str, dtype: str) -> Column:
    column = quoted(name)
    if dtype == "string":
        return col(column)
    if dtype == "timestamp_ntz":
        return parse_utc(col(column))
    # Exports write 12 as 12.0 in integer columns that contain nulls.
    cast_attempts = f"try_cast({column} AS {dtype}), try_cast(regexp_replace({column}, '[.]0+$', '') AS {dtype})"
    error_message = literal(f"The CSV column {name} must hold {dtype} values but has: ")
    return expr(
        f"if({column} IS NULL, NULL, coalesce({cast_attempts}, raise_error({error_message} || {column})))"
    )
