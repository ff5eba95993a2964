"""Tests that compare strict JSON parsing with Python's parser. Malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from quillwake.functions.json import is_json, to_single_line
from quillwake.operators.changes import (
    flatten_changes,
    parse_changes,
    with_event_fields,
)
from quillwake.reports.responses import profile_json_paths
from quillwake.schemas import LAKE, TOPIC_RECORD
from tests.support.build import make_df, make_record
from tests.support.compare import assert_rows, collect_rows, parse_strict_json

VALID_JSON = '{"id": 12, "meta": {"id": "a\\u00e9\\n", "x": [1.5e3, null]}, "title": "T", "z": [{}, true]}'


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    fragments = [
        *"{}[]\",:\\ \n\t01-.e'",
        "",
        "",
        "NaN",
        "null",
        '],"x":[',
        "}{",
        "/**/",
        "\x00",
        "\ufeff",
    ]
    cases = {
        VALID_JSON,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        "1,2",
        '{}],"x":[2',
        "{} {}",
        "-Infinity",
    }
    for _ in range(4_000):
        text = VALID_JSON
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(text) + 1)
            fragment = rng.choice(fragments)
            end = start + rng.choice([0, 1, 1, 9, 99])
            text = text[:start] + fragment + text[end:]
        cases.add(text)
    return sorted(cases)


def make_records_df(spark, values):
    return make_df(
        spark,
        TOPIC_RECORD,
        [make_record(offset, value) for offset, value in enumerate(values)],
    )


def test_is_json_matches_strict_parser(spark, texts):
    input_df = make_df(spark, "text string", [(text,) for text in [*texts, None]])
    expected = [(text, parse_strict_json(text)[0]) for text in texts] + [(None, False)]
    assert_rows(input_df.select("text", is_json(col("text"))), expected)


def test_is_event_matches_valid_json_objects(spark, texts):
    events_df = with_event_fields(make_records_df(spark, texts), "title", "meta.id")
    expected = [
        (n, isinstance(parse_strict_json(text)[1], dict))
        for n, text in enumerate(texts)
    ]
    assert_rows(events_df.select("offset", "is_event"), expected)


def test_to_single_line_preserves_json_value(spark, texts):
    valid = [text for text in texts if parse_strict_json(text)[0]]
    valid.append(json.dumps(json.loads(VALID_JSON), indent="\t").replace("\n", "\r\n"))
    input_df = make_df(spark, "text string", [(text,) for text in valid])
    for text, line in collect_rows(
        input_df.select("text", to_single_line(col("text")))
    ):
        assert line.splitlines() == [line] and json.loads(line) == json.loads(text)


def test_extracts_fields_as_strings(spark):
    cases = [
        ('{"id":12,"meta":{"id":false},"zz":1}', "12", "false"),
        ('{"id":{"b": 1, "a": [null]}}', '{"b":1,"a":[null]}', None),
        ('{"id":123456789012345678901234}', "123456789012345678901234", None),
        ('{"id":1,"id":2,"meta":{"id":3,"id":null}}', "2", None),
        ('{"ID":1,"Meta":{"id":1}}', None, None),
        ('{"meta":[{"id":1}],"id":""}', "", None),
        ('{"meta":"{\\"id\\":1}","id":1}', "1", None),
        ('{"meta":{"id":1},"meta":"gone","id":1}', "1", None),
        ('{"meta":"gone","meta":{"id":1},"log_params":[]}', None, "1"),
        ('[{"id":1}]', None, None),
        (b'{"id":"\xff"}', None, None),
    ]
    events_df = with_event_fields(
        make_records_df(spark, [case[0] for case in cases]), "id", "meta.id"
    )
    expected = [(offset, *case[1:]) for offset, case in enumerate(cases)]
    assert_rows(events_df.select("offset", "id", "meta_id"), expected)


def test_object_without_schema_fields_parses_to_struct_of_nulls(spark):
    parsed_df = parse_changes(
        make_records_df(spark, ['{"length":{"x":1},"revision":[],"$schema":"s"}'])
    )
    expected = [({"new": None, "old": None}, None, "s")]
    assert_rows(parsed_df.select("length", "revision", "schema"), expected)


def test_malformed_value_still_produces_lake_row(spark):
    lake_df = flatten_changes(
        make_records_df(spark, [None, "", "{", "null"]), col("timestamp")
    )
    assert lake_df.columns == LAKE.names
    assert_rows(lake_df, [(None,) * 25 + ("20250109",)] * 4)


def make_nested_json(depth, inner=""):
    return "[" * depth + inner + "]" * depth


LONG_KEY = json.dumps('k\n"é' * 20_000, ensure_ascii=False)


def test_is_json_handles_deep_nesting_and_long_tokens(spark):
    valid = [
        make_nested_json(999),
        make_nested_json(1_500),
        make_nested_json(50_000, '{"a":1}'),
        "9" * 1_200,
    ]
    valid += [
        f"{{{LONG_KEY}:{LONG_KEY}}}",
        make_nested_json(1_500, f'{{"{"k" * 50_001}" :1}}'),
    ]
    invalid = [
        make_nested_json(1_500)[:-1],
        make_nested_json(1_500, "x"),
        f"{make_nested_json(1_500)},1",
        f"{make_nested_json(1_500)} x",
    ]
    invalid += [
        f'{make_nested_json(1_500)},"a":1',
        f'{make_nested_json(1_500)}],"a":[1',
        f"{{{LONG_KEY}}}",
    ]
    invalid += [
        f'{{{LONG_KEY[:-1]}{bad_suffix}":1}}' for bad_suffix in ("\\x", "\t", '"')
    ]
    input_df = make_df(spark, "n int, text string", enumerate(valid + invalid))
    expected = [(n, n < len(valid)) for n in range(len(valid + invalid))]
    assert_rows(input_df.select("n", is_json(col("text"))), expected)


def test_profiles_deeply_nested_json_paths(spark):
    bodies_df = make_df(
        spark, "body string", [(make_nested_json(11_000, '{"a":1,"a":"}","b":null}'),)]
    )
    profile_df = (
        profile_json_paths(bodies_df)
        .groupBy("json_type")
        .agg(count("*"), F.max(length("path")))
    )
    expected = [("array", 11_000, 21_999), ("object", 1, 22_001)]
    assert_rows(profile_df, [*expected, ("string", 1, 22_003), ("null", 1, 22_003)])
