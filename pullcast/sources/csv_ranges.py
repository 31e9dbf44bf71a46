"""Read large multiline CSV files in parallel, with one task per byte range.

Spark can split such files only into lines, not records. A line with an odd quote count either opens or closes a
multiline record, depending on all preceding quotes. The first pass counts these lines per range, and a running sum over
the small result identifies the ranges that start inside a record. In the second pass, each task assembles the records
contained in its range. Records that span a range boundary are rebuilt from the fragments saved by the first pass.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from pullcast.session import clone_session
from pullcast.workspace import materialize

# If a record extends more than this many bytes across a range boundary, the table's files are not split.
MAX_END_BYTES = 2**21
# The range size grows to stay within this count, because the list of ranges that start inside a record is broadcast.
MAX_RANGES = 1_000_000

_RANGE = ["file", "start", "project"]
_ENDS = pa.schema(
    {
        "file": pa.int64(),
        "start": pa.int64(),
        "project": pa.string(),
        "odd_lines": pa.int64(),
        "head": pa.binary(),
        "tail": pa.binary(),
        "is_sound": pa.list_(pa.bool_()),
    }
)
# Matches zero or more complete fields followed by an unterminated quoted field.
_OPENS_A_FIELD = r'(?s)^(?:(?:"(?:[^"]|"")*"|[^",]*),)*"(?:[^"]|"")*$'
# Spark's single-record CSV parser treats this Unicode noncharacter as a line separator.
_ROW_END_MARK = chr(0xFFFF)

# Serialize this module's code with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_range_size(table: DataFrame, path: str) -> int | None:
    """Return the number of bytes per task for the ``table`` at ``path``, or None if no file exceeds that size."""
    spark = table.sparkSession
    total_bytes = int(table._jdf.queryExecution().analyzed().stats().sizeInBytes())
    range_bytes = max(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        total_bytes // MAX_RANGES,
    )
    if (
        total_bytes <= range_bytes
        or spark.read.load(path, format="binaryFile")
        .where(col("length") > range_bytes)
        .isEmpty()
    ):
        return None
    return range_bytes


def read_large_file_records(
    spark: SparkSession, path: str, range_bytes: int, by_project: bool
) -> DataFrame | None:
    """Read each ``record`` from files larger than ``range_bytes``, with its ``project`` partition if ``by_project``.

    Returns None if the files cannot be split because unquoted fields contain quotes or a record is too long.
    """
    # Pin the range size: by default it depends on the available cores, which may change between the two passes.
    split_conf = {"maxPartitionBytes": range_bytes, "openCostInBytes": range_bytes}
    reader = clone_session(
        spark, {f"spark.sql.files.{name}": size for name, size in split_conf.items()}
    ).read
    lines_df = reader.schema("value string" + ", project string" * by_project).text(
        path, lineSep="\n"
    )
    lines_df = lines_df.where(col("_metadata.file_size") > range_bytes).selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "project" if by_project else "string(NULL) AS project",
        "binary(value) AS line",
    )
    file_window = Window.partitionBy("file")
    ranges_df = materialize(
        lines_df.mapInArrow(_scan_range_boundaries, from_arrow_schema(_ENDS))
    ).withColumns(
        {
            "before": F.sum("odd_lines").over(file_window.orderBy("start"))
            - col("odd_lines"),
            "total": F.sum("odd_lines").over(file_window),
        }
    )
    ranges_df = ranges_df.selectExpr(
        "*",
        "before % 2 = 1 AS starts_inside",
        "(before + odd_lines) % 2 = 1 AS ends_inside",
    )
    heads_df = ranges_df.where("starts_inside").selectExpr(
        *_RANGE, "before AS opening", "head AS part"
    )
    tails_df = ranges_df.where("ends_inside AND odd_lines > 0").selectExpr(
        *_RANGE, "before + odd_lines", "tail"
    )
    has_malformed_quotes = "total % 2 = 1 OR NOT is_sound[int(starts_inside)]"
    is_too_long = "starts_inside AND head IS NULL OR ends_inside AND tail IS NULL"
    if not ranges_df.where(f"{has_malformed_quotes} OR {is_too_long}").isEmpty():
        return None

    boundary_records = heads_df.union(tails_df).groupBy("file", "project", "opening")
    boundary_records = boundary_records.agg(
        expr("listagg(part, X'0A') WITHIN GROUP (ORDER BY start) AS record")
    )
    mid_record_ranges_df = broadcast(
        ranges_df.where("starts_inside").select("file", "start", "starts_inside")
    )
    inner_records_df = lines_df.join(
        mid_record_ranges_df, ["file", "start"], "left"
    ).mapInArrow(_extract_inner_records, "project string, record binary")
    records_df = boundary_records.select("project", "record").union(inner_records_df)
    return records_df.where("length(record) > 0").withColumn(
        "record", col("record").cast("string")
    )


def _scan_range_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per range with its boundary fragments and its number of lines with an odd quote count.

    ``head`` holds the lines through the first such line, and ``tail`` holds those from the last one onward.
    ``is_sound`` flags whether the range is parseable if it starts outside (index 0) or inside (index 1) a record.
    """
    for range_info, chunks in _group_by_range(batches):
        odd_line_count, head, tail, is_parseable = 0, [], [], [True, True]
        for _, lines in chunks:
            odd_line_indices = np.flatnonzero(_has_odd_quote_count(lines))
            if not odd_line_count:
                head = _extend_boundary_lines(
                    head,
                    (
                        lines[: odd_line_indices[0] + 1]
                        if len(odd_line_indices)
                        else lines
                    ),
                )
            tail = (
                _extend_boundary_lines([], lines[odd_line_indices[-1] :])
                if len(odd_line_indices)
                else _extend_boundary_lines(tail, lines)
            )
            opens_field = pc.match_substring_regex(
                lines.take(odd_line_indices), _OPENS_A_FIELD
            ).to_numpy(zero_copy_only=False)
            is_readable = not pc.any(pc.match_substring(lines, _ROW_END_MARK)).as_py()
            for starts_inside in (0, 1):
                is_parseable[starts_inside] &= is_readable and bool(
                    opens_field[(odd_line_count + starts_inside) % 2 :: 2].all()
                )
            odd_line_count += len(odd_line_indices)
        head, tail = (
            None if fragment is None else b"\n".join(fragment)
            for fragment in (head, tail)
        )
        summary = {
            **range_info,
            "odd_lines": odd_line_count,
            "head": head,
            "tail": tail,
            "is_sound": is_parseable,
        }
        yield pa.RecordBatch.from_pylist([summary], _ENDS)


def _extract_inner_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start and end within the same range."""
    for range_info, chunks in _group_by_range(batches):
        in_quotes = skip_first_record = bool(range_info["starts_inside"])
        pending_lines = pa.array([], pa.binary())
        for _, lines in chunks:
            ends_in_quotes = (
                np.cumsum(_has_odd_quote_count(lines)) + in_quotes
            ) % 2 == 1
            offsets = np.append(
                0, np.flatnonzero(~ends_in_quotes) + len(pending_lines) + 1
            ).astype(np.int32)
            lines = pa.concat_arrays([pending_lines, lines])
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")[
                int(skip_first_record) :
            ]
            pending_lines = lines[offsets[-1] :]
            in_quotes = ends_in_quotes[-1]
            skip_first_record = skip_first_record and ends_in_quotes.all()
            projects = pa.repeat(
                pa.scalar(range_info["project"], pa.string()), len(records)
            )
            yield pa.record_batch({"project": projects, "record": records})


def _group_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[tuple[dict, pa.Array]]]]:
    """Group a task's lines by byte range, returning each range's metadata and its consecutive chunks of lines."""

    def iter_chunks() -> Iterator[tuple[dict, pa.Array]]:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(
                    np.diff(batch["file"].to_numpy())
                    | np.diff(batch["start"].to_numpy())
                )
                + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield batch.drop_columns("line").slice(start, 1).to_pylist()[0], batch[
                    "line"
                ][start:stop]

    return groupby(iter_chunks(), lambda chunk: chunk[0])


def _has_odd_quote_count(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy() % 2 == 1


def _extend_boundary_lines(
    fragment: list[bytes] | None, lines: pa.Array
) -> list[bytes] | None:
    return (
        None
        if fragment is None or sum(map(len, fragment)) + lines.nbytes > MAX_END_BYTES
        else fragment + lines.to_pylist()
    )
