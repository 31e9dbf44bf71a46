"""File-backed lookup tables of any size, keyed by 64-bit hash and range-partitioned into sorted array files.

Tasks write the files and memory-map them one at a time, so no process ever holds the whole table in memory.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from pullcast.llm import task_files
from pullcast.llm.arrays import unique_hashes, factorize, look_up
from pullcast.llm.tables import materialize
from pullcast.workspace import resolve_output_folder

FILE_ROWS = 2**20


@dataclass(frozen=True)
class ArrayFiles:
    """A lookup table of ``size`` keys with ``width`` values each. A key is stored in file ``names[key >> shift]``."""

    folder: str
    names: dict[int, str]
    shift: int
    size: int
    width: int

    def look_up(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the row of values for each key, filled with ``default`` for missing keys."""
        unique_keys, inverse = factorize(keys)
        sorted_keys, _, sorted_inverse = unique_hashes(unique_keys)
        return (
            self.look_up_sorted(sorted_keys, default)
            .take(sorted_inverse, axis=0)
            .take(inverse, axis=0)
        )

    def look_up_sorted(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Like ``look_up``, but requires ``keys`` to be sorted in ascending order."""
        result = np.full((len(keys), self.width), default, np.float64)
        partition_ids = keys >> self.shift
        for start, stop in pairwise(
            [
                *np.flatnonzero(np.diff(partition_ids, prepend=partition_ids[:1] - 1)),
                len(keys),
            ]
        ):
            if file_name := self.names.get(int(partition_ids[start])):
                data = np.frombuffer(
                    task_files.memory_map_file(self.folder, file_name), np.int64
                )
                stored_keys, values = np.split(data, [len(data) // (1 + self.width)])
                values = values.view(np.float64).reshape(-1, self.width)
                result[start:stop] = look_up(
                    stored_keys, values, keys[start:stop], default
                )
        return result


def write_array_files(rows: DataFrame) -> ArrayFiles:
    """Write ``rows`` to the shared folder. The first column must be ``key``, a unique hash, and the rest numeric."""
    rows = materialize(rows)
    row_count = rows.count()
    folder = resolve_output_folder(rows.sparkSession, None, "arrays")
    shift = 64 - max((row_count // FILE_ROWS).bit_length(), 1)
    partitions = rows.select(shiftright("key", shift).alias("part"), "*").groupBy(
        "part"
    )
    file_names_df = partitions.applyInArrow(
        lambda partition: _write(folder, partition), "part bigint, name string"
    )
    return ArrayFiles(
        folder, dict(file_names_df.collect()), shift, row_count, len(rows.columns) - 1
    )


def _write(folder: str, rows: pa.Table) -> pa.Table:
    partition_ids, keys, *values = (
        column.to_numpy() for column in rows.sort_by("key").columns
    )
    file_name = task_files.new_file_name("arrays")
    with task_files.create(folder, file_name) as file:
        file.write(keys.tobytes())
        file.write(np.column_stack(values).astype(np.float64).tobytes())
    return pa.table({"part": partition_ids[:1], "name": [file_name]})
