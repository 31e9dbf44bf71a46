from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from pullcast.llm.count_runs import (
    merge_count_runs,
    encode_count_runs,
    compress_matrix,
    decompress_matrix,
)

key_strategy = st.integers(-(2**63), 2**63 - 1) | st.integers(-9, 9)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(key_strategy, st.integers(1, 2**40)), min_size=1, max_size=4
    ),
    st.integers(1, 300),
)
def test_merged_runs_match_counter_sum(blocks, num_ranges):
    matrices = [
        np.array(sorted(block.items()), np.int64).reshape(-1, 2) for block in blocks
    ]
    runs = pa.concat_tables(
        encode_count_runs(matrix[:, 0], matrix[:, 1:], num_ranges)
        for matrix in matrices
    )
    actual = {}
    for range_id in runs["range"].unique():
        keys, totals, _ = merge_count_runs(
            runs.filter(pc.field("range") == range_id), 1
        )
        actual.update(zip(keys.tolist(), totals[:, 0].tolist()))
    assert actual == sum(map(Counter, blocks), Counter())


def test_large_matrix_compression_round_trip():
    matrix = np.random.default_rng(1).integers(-5, 70_000, (5000, 3))
    assert (decompress_matrix(compress_matrix(matrix), 3) == matrix).all()
