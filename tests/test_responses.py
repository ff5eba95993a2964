"""Tests checking the response archive and JSON path profile against Python's JSON parser."""

import json
from collections import Counter

import pytest

from quillwake.jobs.responses import responses_to_archive
from quillwake.reports.responses import profile_json_paths
from quillwake.schemas import API_RESPONSE
from quillwake.sinks.archive import read_archive
from quillwake.sources.dataset import read_table
from tests.support.build import make_df
from tests.support.compare import assert_rows, collect_rows, parse_strict_json

# Synthetic response bodies, some deliberately malformed.
EDGE_CASE_BODIES = [
    '\r\n\t{"a": [1e400, -0, 9223372036854775807, 0.1],\r "a/~*": {}, "": [[], null]} ',
    '{"twice": 1, "twice": {"document": "  two  spaces \\n \u2028 😀"}}',
    "[" * 200 + "]" * 200,
    *("null", '"}"', "", None, "[1,]", "NaN", "{} x", '"tab\t"'),
]


@pytest.fixture
def responses(spark, sample):
    edge_case_rows = [
        {"doc_id": -n, "body": body} for n, body in enumerate(EDGE_CASE_BODIES)
    ]
    return read_table(spark, sample("sf0.01"), "api_responses").union(
        make_df(spark, API_RESPONSE, edge_case_rows)
    )


def test_archive_stores_each_valid_body_once(spark, responses, tmp_path):
    archive_path = str(tmp_path / "archive")
    responses_to_archive(
        responses.selectExpr("doc_id + 1 AS doc_id", "body"), archive_path
    )
    rejected_df = responses_to_archive(responses, archive_path)

    parsed = {
        doc_id: parse_strict_json(body)
        for doc_id, body in collect_rows(responses.select("doc_id", "body"))
    }
    assert_rows(
        rejected_df, [(doc_id,) for doc_id, (valid, _) in parsed.items() if not valid]
    )
    archived_rows = collect_rows(read_archive(spark, archive_path))
    assert len(archived_rows) == len(parsed)
    assert {
        doc_id: (stored, text and json.loads(text))
        for doc_id, stored, text in archived_rows
    } == parsed

    files = (tmp_path / "archive").glob("stored=true/part-*")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    documents = {doc_id: value for doc_id, (valid, value) in parsed.items() if valid}
    assert {record["doc_id"]: record["document"] for record in records} == documents


def test_directory_with_unrelated_files_is_not_overwritten(responses, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        responses_to_archive(responses, str(tmp_path))


def test_every_json_path_is_profiled(responses):
    def visit(path, value):
        first_char = json.dumps(value)[0]
        json_types = {
            "{": "object",
            "[": "array",
            '"': "string",
            "t": "boolean",
            "f": "boolean",
            "n": "null",
        }
        yield path, json_types.get(first_char, "number")
        for child in value if first_char == "[" else ():
            yield from visit(f"{path}/*", child)
        for key in value if first_char == "{" else ():
            escaped = key.replace("~", "~0").replace("/", "~1").replace("*", "~2")
            yield from visit(f"{path}/{escaped}", value[key])

    parsed = (
        parse_strict_json(body) for (body,) in collect_rows(responses.select("body"))
    )
    counts_per_doc = [Counter(visit("$", value)) for valid, value in parsed if valid]
    expected = [
        (*key, count, sum(key in doc_counts for doc_counts in counts_per_doc))
        for key, count in sum(counts_per_doc, Counter()).items()
    ]
    assert_rows(profile_json_paths(responses), expected)
