"""Test strict JSON parsing. All malformed JSON inputs are synthetic."""

import json

from pyspark.sql.functions import col

from scenebook.functions import granule_events, strict_json
from tests.support import rows


def apply(spark, column_fn, json_strings):
    parsed_df = strict_json.with_parsed_json(
        spark.createDataFrame([(text,) for text in json_strings], "text string"),
        "doc",
        col("text"),
    )
    return {
        row["text"]: row["result"]
        for row in rows(parsed_df.select("text", column_fn(col("doc")).alias("result")))
    }


def test_is_object_accepts_only_well_formed_json_objects(spark):
    valid_objects = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}']
    invalid_inputs = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
    ]
    expected = dict.fromkeys(valid_objects, True) | dict.fromkeys(invalid_inputs, False)
    assert apply(spark, strict_json.is_object, expected) == expected


def test_text_does_not_coerce_other_types(spark):
    expected = {
        '{"a": " \\u00e9\\n"}': " é\n",
        '{"a": 1, "a": "last"}': "last",
        '{"a": "first", "a": 1}': None,
        '{"A": "x"}': None,
        '{"a": ["x"]}': None,
        '{"a": null}': None,
    }
    assert apply(spark, lambda doc: strict_json.text(doc, "$.a"), expected) == expected


def test_get_integer_does_not_coerce_other_types(spark):
    expected = {'{"a": -3}': -3} | dict.fromkeys(
        f'{{"a": {text}}}' for text in ('"3"', "3.0", "3e0", "true", "3000000000")
    )
    assert (
        apply(spark, lambda doc: strict_json.get_integer(doc, "$.a"), expected)
        == expected
    )


def test_fragment_returns_field_value_as_json_string(spark):
    field_values = [{"z": 1.5, "a": {"é": [None]}}, "text", [1], 7]
    fragments = apply(
        spark,
        lambda doc: strict_json.fragment(col("text"), doc, "a"),
        [json.dumps({"a": value}) for value in field_values],
    )
    assert [json.loads(fragment) for fragment in fragments.values()] == field_values


def test_event_round_trips_through_json_with_and_without_debug_bucket(spark):
    events_df = spark.createDataFrame(
        [('g"1', "s\n", 2, "sandbox"), ("g", None, 0, None)],
        "granule_id string, source_granule_id string, attempt int, debug_bucket string",
    )
    parsed_df = strict_json.with_parsed_json(
        events_df, "doc", granule_events.to_json(*map(col, events_df.columns))
    )
    assert parsed_df.filter(
        granule_events.validation_error(col("doc")).isNotNull()
    ).isEmpty()
    assert rows(
        parsed_df.select("doc")
        .withColumns(granule_events.from_json(col("doc")))
        .drop("doc")
    ) == rows(events_df)
