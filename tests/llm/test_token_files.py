import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from pullcast.llm.planes import TOKEN_ID_DTYPE, PlaneReader, PlaneWriter
from pullcast.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import documents, sorted_rows, make_edge_case_rows


def serialize_token_file(ids: np.ndarray, chunk_tokens: int, plane_bits: int) -> bytes:
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, chunk_tokens, plane_bits)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.append(pa.array([doc_id]), doc_tokens, np.array([len(doc_tokens)]))
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 100, 1003])
def test_any_token_range_round_trips(plane_bits, count):
    ids = np.random.default_rng(1).integers(0, 2**32, count).astype(TOKEN_ID_DTYPE)
    reader = PlaneReader(pa.BufferReader(serialize_token_file(ids, 100, plane_bits)))
    assert reader.documents["n_tokens"].sum() == reader.n_tokens == count
    for start, stop in [(0, count), (0, 0), (99, 101), (100, 200), (950, 5000)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_compress_better_than_raw_ids(plane_bits):
    ids = np.random.default_rng(2).exponential(3000, 100_000).astype(TOKEN_ID_DTYPE)
    assert len(serialize_token_file(ids, 2**16, plane_bits)) < 0.9 * len(
        zstandard.compress(ids)
    )


def test_corruption_is_detected_and_other_chunks_remain_readable():
    ids = np.arange(1000, dtype=TOKEN_ID_DTYPE)
    # Deliberately corrupt the file.
    corrupted = bytearray(serialize_token_file(ids, 100, 8))
    corrupted[30] ^= 1
    reader = PlaneReader(pa.BufferReader(corrupted))
    assert reader.ids(100, 1000).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="footer"):
        PlaneReader(pa.BufferReader(corrupted[:-1]))


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_edge_case_rows_form_contiguous_stream_ordered_by_doc_id(
    spark, library, tmp_path, planes
):
    rows = make_edge_case_rows()[::-1]
    output_dir = str(tmp_path / "a b%20c")
    write_token_files(
        documents(spark, rows), output_dir, end_id=7, planes=planes, chunk_tokens=1000
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, [*library.encode(text or "").ids, 7]) for doc_id, text in rows]
    assert sorted_rows(
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()) for row in actual
    ) == sorted_rows(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_duplicate_rows_spread_across_shards_and_failed_attempt_file_is_ignored(
    spark, tmp_path
):
    docs = spark.range(0, 4000, 1, 8).selectExpr("1 AS doc_id", "'same' AS text")
    write_token_files(docs, str(tmp_path))
    shards = list(tmp_path.glob("shards/*.ids"))
    (tmp_path / "shards/shard-00000000-lost.ids").write_bytes(
        shards[0].read_bytes()[:50]
    )
    assert len(shards) >= 4 and read_token_files(spark, str(tmp_path)).count() == 4000
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path))


def test_empty_input_reads_back_empty(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
