"""Tests for parsing responses, titles and catalogue files. The malformed bodies and files are synthetic."""

import json
from datetime import datetime

import pytest

from tallyhouse.plans.ingestion import refresh_catalog
from tallyhouse.sources import catalog, responses, titles
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.storage.commits import Snapshot
from tests.builders import (
    element,
    month,
    point,
    make_response,
    collect_sorted_rows,
    series,
    title,
)

VALID_ELEMENT = element(1, point(month(1), 5.5))
INVALID_BODIES = {
    "null": None,
    "empty": "",
    "blank": " \n",
    "markup": "<html>busy</html>",
    "cut off": json.dumps([VALID_ELEMENT])[:-9],
    "text after the list": json.dumps([VALID_ELEMENT]) + " trailing",
    "two lists": "[] []",
    "two lists with a comma": "[],[]",
    "a field after the list": json.dumps([VALID_ELEMENT]) + ',"x":1',
    "the end of an object after the list": json.dumps([VALID_ELEMENT])
    + ',"closed":true} garbage',
    "a list as a field after the list": '[],"content":' + json.dumps([VALID_ELEMENT]),
    "a bracket too many": json.dumps([VALID_ELEMENT]) + "]",
    "a lone object": json.dumps(VALID_ELEMENT),
    "JSON null": "null",
    "single quotes": "[{'status': 'FAILED'}]",
    "a null element": [VALID_ELEMENT, None],
    "a number as element": [VALID_ELEMENT, 4],
    "a nested list": [[VALID_ELEMENT]],
    "no object": [{"status": "SUCCESS"}],
    "a message as object": [{"status": "SUCCESS", "object": "try later"}],
    "an empty text as object": [{"status": "SUCCESS", "object": ""}],
    "an object in a text": [
        {"status": "SUCCESS", "object": json.dumps(VALID_ELEMENT["object"])}
    ],
    "a list as object": [{"status": "SUCCESS", "object": [VALID_ELEMENT["object"]]}],
    "a number as coordinate": [{"status": "SUCCESS", "object": {"coordinate": 1.4}}],
    "a text as id": [element("v1", point(month(1), 1))],
    "a text as value": [element(1, point(month(1), "5.5"))],
    "NaN as value": [element(1, point(month(1), "NaN"))],
    "an impossible date": [element(1, point("2025-02-30", 1))],
    "a date without its zeros": [element(1, point("2025-2-1", 1))],
    "a release time with a zone": [
        element(1, point(month(1), 1, releaseTime="2025-02-07T08:30Z"))
    ],
    "endless nesting": '[{"status": "FAILED", "object": ' + "[" * 5000,
    "a fraction as code": [element(1, point(month(1), 1, statusCode=1.5))],
    "a number as point": [element(1, 7)],
    "an object as point list": [
        {"status": "SUCCESS", "object": {"vectorId": 1, "vectorDataPoint": {}}}
    ],
}
VALID_BODIES = {
    "no elements": [],
    "several lines": json.dumps([VALID_ELEMENT], indent=2) + "\n",
    "an empty object": [{"status": "SUCCESS", "object": {}}],
    "null points": [
        {"status": "SUCCESS", "object": {"vectorId": 1, "vectorDataPoint": None}}
    ],
    "unknown keys": [{**element(1, point(month(1), 1, note={"a": [1]})), "misfit": 1}],
    "an unknown key in the object": [
        {"status": "SUCCESS", "object": {"vectorId": 1, "misfit": "x"}}
    ],
    "anything in a failure": [
        {"status": "FAILED", "object": [1, "two"]},
        {"object": {"vectorId": "x"}},
    ],
    "status after the object": [
        {"object": VALID_ELEMENT["object"], "status": "SUCCESS"}
    ],
}


def test_only_arrays_of_valid_elements_are_readable(table):
    bodies = {**INVALID_BODIES, **VALID_BODIES}
    raw_df = table(
        "api_responses",
        [make_response(n, body) for n, body in enumerate(bodies.values())],
    )
    actual = collect_sorted_rows(
        responses.parse_responses(raw_df), "fetch_id", "unreadable"
    )
    assert [
        name for name, (_, unreadable) in zip(bodies, actual, strict=True) if unreadable
    ] == list(INVALID_BODIES)


def matches_schema(value, schema) -> bool:
    """Check parsed JSON against a schema of dicts, single-item lists, type tuples and datetime formats."""
    if value is None:
        return True
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            matches_schema(value.get(key), field) for key, field in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            matches_schema(item, schema[0]) for item in value
        )
    if isinstance(schema, str):
        return datetime.strptime(str(value), schema).strftime(schema) == value
    return type(value) in schema


def is_valid_body(body: str) -> bool:
    fields = {
        "refPer": "%Y-%m-%d",
        "value": (int, float),
        "statusCode": (int,),
        "symbolCode": (int,),
    }
    schema = {
        "vectorId": (int,),
        "vectorDataPoint": [{**fields, "releaseTime": "%Y-%m-%dT%H:%M"}],
    }
    try:
        parsed = json.loads(body)
        if not isinstance(parsed, list) or not all(
            isinstance(item, dict) for item in parsed
        ):
            return False
        objects = [
            item.get("object") for item in parsed if item.get("status") == "SUCCESS"
        ]
        return None not in objects and matches_schema(objects, [schema])
    except ValueError:
        return False


@pytest.mark.parametrize("others", [[], [{"status": "FAILED", "object": "busy"}]])
def test_validation_of_mutated_bodies_matches_reference_parser(table, others):
    points = (
        point(month(1), 5.5, releaseTime="2025-02-07T08:30"),
        point(month(2), None),
    )
    valid_body = json.dumps([element(12, *points), *others])
    bodies = [
        mutated
        for i in range(len(valid_body))
        for mutated in (
            valid_body[:i],
            *(valid_body[:i] + char + valid_body[i + 1 :] for char in ("", *'1"[]{},')),
        )
    ]
    raw_df = table(
        "api_responses", [make_response(n, body) for n, body in enumerate(bodies)]
    )
    actual = collect_sorted_rows(
        responses.parse_responses(raw_df), "fetch_id", "unreadable"
    )
    assert [
        body
        for body, (_, unreadable) in zip(bodies, actual, strict=True)
        if unreadable == is_valid_body(body)
    ] == []


def test_flatten_casts_fields_and_leaves_missing_fields_null(table):
    full_point = point(
        month(6),
        12,
        decimals=1,
        scalarFactorCode=3,
        symbolCode=1,
        releaseTime="2025-09-28T02:50",
    )
    raw_df = table(
        "api_responses",
        [
            make_response(
                1, [element(2**40, full_point, {"refPer": "2025-07-01"}, {"value": 1})]
            )
        ]
        * 2,
    )
    assert collect_sorted_rows(responses.flatten(raw_df)) == [
        (1000, 1, 2**40, month(6), 12.0, 1, 3, 1, 0, datetime(2025, 9, 28, 2, 50)),
        (1000, 1, 2**40, month(7), None, None, None, None, None, None),
    ]


def test_rejected_fetch_reports_first_three_failures(table):
    failures = [{"status": "FAILED", "object": f"message {n}"} for n in range(5)]
    rows = [
        make_response(1, [VALID_ELEMENT, *failures[:2]], 0),
        make_response(1, failures[2:], 1),
        make_response(2, [VALID_ELEMENT]),
    ]
    rejected, accepted = Delivery.receive(table("api_responses", rows)).fetches
    assert rejected.fault.startswith("failed elements: 5; ")
    assert [n for n in range(5) if f"message {n}" in rejected.fault] == [0, 1, 2]
    assert accepted.fault is None


def save(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_multiline_response_file_is_parsed_and_empty_file_fails_fetch(spark, tmp_path):
    body = json.dumps([VALID_ELEMENT], indent=1)
    files = {
        "fetch_id=1/17.json": body,
        "fetch_id=2/first part.json": body,
        "fetch_id=2/rest.json": "",
    }
    raw_df = responses.read_response_files(
        spark, save(tmp_path, {**files, "fetch_id=1/notes.txt": "no response"})
    )
    delivery = Delivery.receive(raw_df)
    assert [fetch.fault for fetch in delivery.fetches] == [None, "unreadable bodies: 1"]
    assert collect_sorted_rows(
        delivery.points.where("fetch_id = 1"), "response_id", "value"
    ) == [(17, 5.5)]


def test_titles_are_validated_against_raw_responses(table):
    catalog_rows = [series(1), series(2, "Employment", industry="Trade"), series(3)]
    api_titles = [
        (1, "an earlier answer"),
        (1, title(catalog_rows[0])),
        (2, title(catalog_rows[0])),
    ]
    body = [
        {"status": "SUCCESS", "object": {"vectorId": key, "SeriesTitleEn": text}}
        for key, text in api_titles
    ]
    series_info_df = titles.parse_series_info(
        table("api_responses", [make_response(4, body)])
    )
    problems_df = titles.find_title_problems(
        table("series_catalog", catalog_rows), series_info_df
    )
    assert collect_sorted_rows(
        problems_df, "vector_id", "problem", "expected_title"
    ) == [
        (2, "mismatch", "Eastmark;Trade;Estimate;Seasonally adjusted"),
        (
            3,
            "missing",
            "Eastmark;Unemployment rate;Total - Gender;15 years and over;Estimate;Seasonally adjusted",
        ),
    ]


YAML_CONFIG = """
labour_force:
  table: "T-1"
  series:
    - {vector_id: 1, geography: Eastmark, indicator: Employment rate}
employment_by_industry:
  table: "T-2"
  geography: Eastmark
  indicator: Employment
  series:
    - {vector_id: 2, industry: "Fishing, farming", naics: "11", sector: Goods}
"""


def make_json_config(vector_id) -> str:
    entry = {"vector_id": vector_id, "geography": "Westmark", "indicator": "Employment"}
    return json.dumps(
        {"labour_force": {"table_id": "T-1", "series": [entry]}}, indent=1
    )


def test_loads_catalog_from_yaml_and_json(spark, tmp_path):
    pytest.importorskip("yaml")
    catalog_df = catalog.load_catalog_from_files(
        spark,
        save(tmp_path, {"east.yaml": YAML_CONFIG, "west.json": make_json_config(3)}),
    )
    assert collect_sorted_rows(catalog_df) == [
        (
            1,
            "T-1",
            "Eastmark",
            "Employment rate",
            "Total, all industries",
            None,
            None,
            "Percent",
            True,
        ),
        (
            2,
            "T-2",
            "Eastmark",
            "Employment",
            "Fishing, farming",
            "11",
            "Goods",
            "Persons (thousands)",
            False,
        ),
        (
            3,
            "T-1",
            "Westmark",
            "Employment",
            "Total, all industries",
            None,
            None,
            "Persons (thousands)",
            False,
        ),
    ]


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        (make_json_config(3), "repeated vector_id"),
        (make_json_config("three"), "not a catalogue file"),
    ],
)
def test_invalid_catalog_files_raise_error(spark, tmp_path, second, complaint):
    with pytest.raises(Exception, match=complaint):
        catalog.load_catalog_from_files(
            spark, save(tmp_path, {"a.json": make_json_config(3), "b.json": second})
        )


def test_refresh_reports_rejections_and_overwrites_catalog(
    spark, messy_data, data_folder, tmp_path
):
    refresh_catalog(spark, messy_data, tmp_path)
    rejected = dict(
        collect_sorted_rows(
            Snapshot.open(spark, tmp_path).read(catalog.REJECTED_FILES),
            "config_id",
            "reasons",
        )
    )
    assert rejected[3] == ["repeated vector_id"]
    assert rejected[5] == ["missing geography", "repeated vector_id"]

    new_data_dir = data_folder(
        catalog_configs=[{"config_id": 1, **json.loads(make_json_config(77))}]
    )
    assert collect_sorted_rows(
        refresh_catalog(spark, new_data_dir, tmp_path), "vector_id"
    ) == [(77,)]
