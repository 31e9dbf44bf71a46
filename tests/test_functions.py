from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import array_size, col, struct

from pullcast.functions.payloads import (
    flatten,
    object_schema,
    parse_items,
    parse_json_strict,
)
from pullcast.functions.text import null_if_missing
from pullcast.functions.times import hours_between, format_iso_timestamp, parse_utc
from tests.made_up import hours_after_start


def evaluate_expression(spark, texts, expression: Column) -> dict:
    return dict(
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_parse_utc_converts_to_utc_and_returns_null_for_invalid_input(spark):
    expected = {
        "2023-07-20T02:57:04+08:00": datetime(2023, 7, 19, 18, 57, 4),
        "2024-03-10T02:30:00Z": hours_after_start(2.5),
        "2024-03-10 02:30:00": hours_after_start(2.5),
        "2024-03-10T02:00:00-00:30": hours_after_start(2.5),
        "2024-11-03T06:30:00.25+00:00": datetime(2024, 11, 3, 6, 30, 0, 250_000),
        "1582-10-10T00:00:00+18:00": datetime(1582, 10, 9, 6),
        **dict.fromkeys(
            [
                "2024-03-10T02:30:00ZZ",
                "2024-03-10T02:30:00.1234567Z",
                "2024-3-10T02:30:00Z",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "2023-02-29T00:00:00Z",
                "0000-01-01T00:00:00Z",
                "2024-03-10T02:30:00Z\n",
                "2024-03-10",
            ]
        ),
    }
    assert evaluate_expression(spark, expected, parse_utc(col("text"))) == expected


def test_iso_timestamps_round_trip(spark):
    texts = ["2024-03-10T02:30:00Z", "2024-11-03T01:30:00.000125Z"]
    assert evaluate_expression(
        spark, texts, format_iso_timestamp(parse_utc(col("text")))
    ) == dict(zip(texts, texts))


def test_hours_between_is_signed_fractional_and_ignores_daylight_saving(spark):
    pairs = [
        (hours_after_start(1), hours_after_start(2.5)),
        (hours_after_start(4), hours_after_start(0)),
        (hours_after_start(0), hours_after_start(1000)),
        (hours_after_start(0), None),
        (hours_after_start(0), hours_after_start(1 / 3.6e9)),
    ]
    timestamps_df = spark.createDataFrame(
        pairs, "start timestamp_ntz, end timestamp_ntz"
    )
    actual = [
        row[0] for row in timestamps_df.select(hours_between("start", "end")).collect()
    ]
    assert actual == [1.5, -4, 1000, None, 1e-6 / 3600]


def test_parse_items_accepts_only_well_formed_json_arrays(spark):
    # These invalid response bodies are synthetic.
    invalid_bodies = [
        '[{"a": 1},',
        '[{"a": 1}]]',
        "[] x",
        "[],[]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 1},]',
    ]
    invalid_bodies += ["{}", "null", ""]
    expected = {
        ' [ {"a": 1, "a": 2} ]\n': 1,
        "[]": 0,
        '[1, null, {"a": 2}]': 3,
        **dict.fromkeys([*invalid_bodies, None]),
    }
    for schema in ("struct<>", "struct<a: bigint>", "string"):
        assert (
            evaluate_expression(
                spark, expected, array_size(parse_items(col("text"), schema))
            )
            == expected
        )


def test_nested_fields_are_null_unless_every_parent_is_an_object(spark):
    fields = {"id": "bigint", "a.b.c": "string"}
    expected = {
        '{"a": {"b": {"c": "deep"}}, "id": 8589934592}': (2**33, "deep"),
        '{"a": {"b": "text"}, "id": 1}': (1, None),
        '{"a": "{\\"b\\": {\\"c\\": \\"in text\\"}}", "id": 2}': (2, None),
        '{"a": [{"b": {"c": "in a list"}}], "id": 3}': (3, None),
        '{"a": null}': (None, None),
    }
    flattened = struct(
        *flatten(parse_json_strict(col("text"), object_schema(fields)), fields)
    )
    assert evaluate_expression(spark, expected, flattened) == expected


def test_null_if_missing_requires_exact_match(spark):
    expected = {"N/A": None, "": None, "nan": None, " N/A": " N/A", "NONE": "NONE"}
    assert evaluate_expression(spark, expected, null_if_missing("text")) == expected
    expected_custom = {"\\N": None, "it's": None, "N": "N"}
    assert (
        evaluate_expression(
            spark, expected_custom, null_if_missing("text", ["\\N", "it's"])
        )
        == expected_custom
    )
