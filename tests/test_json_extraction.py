"""Test JSON path extraction against a Python reference. Malformed and edge case bodies are synthetic."""

import json
import re
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from fleetscope.plans import clusters
from fleetscope.plans.clusters.extraction import PATHS
from fleetscope.validation import InvalidOptions
from tests.builders import files, read_versioned_table, values

TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "list",
    dict: "object",
}


def walk(value: object, segments: list[str], positions: tuple = ()) -> Iterator[tuple]:
    if not segments:
        yield ",".join(map(str, positions)), value
    elif segments[0][0] != "[":
        if isinstance(value, dict) and segments[0].strip('"') in value:
            yield from walk(value[segments[0].strip('"')], segments[1:], positions)
    elif isinstance(value, list):
        for n, item in enumerate(value):
            if segments[0] in ("[]", f"[{n}]", f"[{n - len(value)}]"):
                yield from walk(item, segments[1:], (*positions, n + 1))


def assert_equals_walk(
    spark, input_dir: str, out_dir: str, paths: tuple[str, ...]
) -> None:
    expected, malformed_ids = {}, []
    for file in pq.read_table(f"{input_dir}/landed_files.parquet").to_pylist():
        if not file["kind"].endswith("_json"):
            continue
        try:
            document = json.loads(file["body"] or "")
        except json.JSONDecodeError:
            malformed_ids.append(file["landing_id"])
            continue
        for path in paths:
            for positions, value in walk(
                document, re.findall(r'".+?"|\[.*?\]|[^.\[]+', path)
            ):
                value_type = TYPES.get(type(value), "number")
                text = value if value_type == "string" else None
                number = float(value) if value_type == "number" else None
                expected_fields = (
                    file["kind"],
                    file["origin"],
                    value_type,
                    text,
                    number,
                    value,
                )
                expected[file["landing_id"], path, positions] = expected_fields

    rows = clusters.resource_json_extract(spark, input_dir, out_dir, paths).collect()
    assert {
        row[:3]: (*row[3:-1], json.loads(row.value_json)) for row in rows
    } == expected
    assert len(rows) == len(expected) > 0
    rejected_df = read_versioned_table(spark, out_dir, "rejected_json_files")
    assert values(rejected_df, "landing_id") == sorted(malformed_ids)


@pytest.mark.parametrize("data", ["sample_dir", "dirty_dir"])
def test_default_paths_match_reference(spark, request, out_dir, data):
    assert_equals_walk(spark, request.getfixturevalue(data), out_dir, PATHS)


def test_edge_case_documents_and_paths_match_reference(spark, data_dir, out_dir):
    bodies = [
        '{"a": 1, "a": [null, true, "12", 1e3, -0.5, 123456789012345678901234567890, [], {}]}',
        '{"A": 1, "\\u0061": "\\u00e9\\n\\"\\ud83d\\ude00", "b": {"c": 1, "c": null}}',
        '{"a": "[1, 2]", "b": [{"c": 1}], "x.y z": {"it\'s?": "null"}}',
        '[[1, [2, 3]], {"a": []}, [], [[4]]]',
        *["null", '"text"', '{"a": 1} trails', '{"a": 1},2', "{'a': 1}", "", " ", None],
    ]
    paths = ("a", "a[]", "a[-1]", "a[1]", "a[-9]", "b.c", "b[].c", "[]", "[][-1][]")
    paths += ('"x.y z".it\'s?',)
    input_dir = data_dir(
        landed_files=files("any_json", *bodies) + files("text", "[1]", first_id=99)
    )
    assert_equals_walk(spark, input_dir, out_dir, paths)
    extracted_df = clusters.resource_json_extract(
        spark, input_dir, paths=["[]"], kinds=["text"]
    )
    assert values(extracted_df, "landing_id", "number_value") == [(99, 1)]


@pytest.mark.parametrize(
    "path", ["", "a.", ".a", "a..b", "a[", "a[x]", "a[]b", "a b", "a[-0]"]
)
def test_invalid_paths_fail_fast(path):
    with pytest.raises(InvalidOptions):
        clusters.resource_json_extract(None, "nowhere", paths=[path])
