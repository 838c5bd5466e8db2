"""End-to-end tests for the CLI commands and their exit codes."""

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.domain import LABOUR_FORCE, NATION, UNEMPLOYMENT
from tallyhouse.plans.loads import scheduled_release
from tallyhouse.warehouse.store import FACTS, Warehouse
from tests.builders import (
    make_series_info,
    element,
    landed,
    month,
    point,
    make_response,
    collect_sorted_rows,
    series,
    title,
)

CATALOG = [
    series(1, LABOUR_FORCE),
    series(2, UNEMPLOYMENT),
    series(3),
    series(4, geography=NATION),
]
SERIES_VALUES = {1: 400.0, 2: 30.0, 3: 7.5, 4: 6.0}
VALID_ELEMENTS = [
    element(vector_id, point(month(6), value), point(month(7), value))
    for vector_id, value in SERIES_VALUES.items()
]
OUT_OF_RANGE_ELEMENTS = [element(4, point(month(7), 150.0))]


@pytest.fixture
def data(data_folder):
    """Return a factory that creates a data folder with one month of history and one verified fetch per response body."""

    def make_data_folder(*bodies, **overrides) -> str:
        tables = {
            "series_catalog": CATALOG,
            "observations": [
                landed(0, vector_id, month(5), value)
                for vector_id, value in SERIES_VALUES.items()
            ],
            "api_responses": [
                make_response(fetch_id, body) for fetch_id, body in enumerate(bodies, 1)
            ],
            "series_info": [
                row
                for fetch_id in range(1, len(bodies) + 1)
                for row in make_series_info(fetch_id, CATALOG)
            ],
        }
        return data_folder(**{**tables, **overrides})

    return make_data_folder


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command and returns its exit code and stdout."""

    def run_command(*args, **options) -> tuple[int, str]:
        flags = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        return main([*args, *flags], spark), capsys.readouterr().out

    return run_command


def test_build_run_query_and_publish(command, data, tmp_path):
    data_dir = data(VALID_ELEMENTS)
    warehouse_dir = tmp_path / "warehouse"
    assert command("build", data=data_dir, warehouse=warehouse_dir)[0] == 0

    exit_code, stdout = command(
        "run", "--full-refresh", data=data_dir, warehouse=warehouse_dir
    )
    summary = json.loads((warehouse_dir / "last_run.json").read_text())
    assert exit_code == 0 and json.loads(stdout) == summary
    assert [
        (fetch["mode"], fetch["facts_inserted"], fetch["changed"])
        for fetch in summary["fetches"]
    ] == [("full", 8, True)]
    assert [check["status"] for check in summary["checks"]] == ["WARN"] + ["PASS"] * 6

    assert (
        "|4.5 "
        in command(
            "sql", "SELECT sum(gap_pts) FROM region_vs_nation", warehouse=warehouse_dir
        )[1]
    )
    assert command("publish", warehouse=warehouse_dir, out=tmp_path / "site")[0] == 0
    assert (
        len(json.loads((tmp_path / "site" / "index.json").read_text())["datasets"])
        == 10
    )


def test_failed_check_blocks_release_but_keeps_loaded_data(
    spark, command, data, tmp_path
):
    exit_code, stdout = command(
        "release",
        data=data(VALID_ELEMENTS, OUT_OF_RANGE_ELEMENTS),
        warehouse=tmp_path,
        out=tmp_path / "site",
    )
    assert exit_code == 1 and "publish\tsite\twithheld" in stdout
    assert not (tmp_path / "site").exists()
    assert Warehouse.open(spark, tmp_path).read(FACTS).where("value = 150").count() == 1

    exit_code, stdout = command("check", warehouse=tmp_path, as_of="2025-08-01")
    assert (
        exit_code == 1
        and "[FAIL] rates_in_range" in stdout
        and "[PASS] data_is_current" in stdout
    )

    exit_code, stdout = command("retract", "2", warehouse=tmp_path)
    assert (
        exit_code == 0
        and "150.0" in stdout
        and command("check", warehouse=tmp_path)[0] == 0
    )


def test_first_release_publishes_nothing_when_only_fetch_is_malformed(
    command, data, tmp_path
):
    # The malformed response body is synthetic test data.
    exit_code, stdout = command(
        "release", data=data("<html>busy"), warehouse=tmp_path, out=tmp_path / "site"
    )
    assert (
        exit_code == 1
        and "series_fully_loaded\tFAIL\t4" in stdout
        and not (tmp_path / "site").exists()
    )


def test_title_mismatch_stops_run_before_warehouse_write(
    spark, command, data, tmp_path
):
    mismatched_data_dir = data(
        VALID_ELEMENTS,
        series_info=make_series_info(
            1, [*CATALOG[:3], series(4, geography="Elsewhere")]
        ),
    )
    assert command("verify-series", data=data(VALID_ELEMENTS)) == (
        0,
        "series checked: 4, problems: 0\n",
    )
    exit_code, stdout = command("verify-series", data=mismatched_data_dir)
    assert exit_code == 1 and "Elsewhere;Unemployment rate" in stdout

    exit_code, stdout = command("run", data=mismatched_data_dir, warehouse=tmp_path)
    assert exit_code == 1 and json.loads(stdout)["fetches"][0]["status"] == "stopped"
    assert [
        check["check_name"]
        for check in json.loads(stdout)["checks"]
        if check["violations"]
    ] == ["series_fully_loaded"]
    assert Warehouse.open(spark, tmp_path).version == 0


def test_run_succeeds_with_only_json_inputs(command, tmp_path):
    series_titles = [
        {"vectorId": row["vector_id"], "SeriesTitleEn": title(row)} for row in CATALOG
    ]
    files = {
        "catalog/series.json": {"labour_force": {"table": "T1", "series": CATALOG}},
        "responses/fetch_id=1/data.json": VALID_ELEMENTS,
        "series_info/fetch_id=1/titles.json": [
            {"status": "SUCCESS", "object": entry} for entry in series_titles
        ],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(json.dumps(content, indent=1))
    folders = {
        name: tmp_path / name
        for name in ("catalog", "responses", "series_info", "warehouse")
    }
    exit_code, stdout = command("run", **folders)
    assert exit_code == 0 and json.loads(stdout)["fetches"][0]["facts_inserted"] == 8


def test_stream_and_run_commands_share_load_ledger(command, data, tmp_path):
    assert command("stream", data=data(VALID_ELEMENTS), warehouse=tmp_path)[0] == 0
    assert (
        command(
            "run",
            data=data(VALID_ELEMENTS, VALID_ELEMENTS),
            warehouse=tmp_path,
            summary=tmp_path / "summary.json",
        )[0]
        == 0
    )
    (fetch,) = json.loads((tmp_path / "summary.json").read_text())["fetches"]
    assert (fetch["fetch_id"], fetch["batch_id"], fetch["changed"]) == (2, 2, False)


def test_check_fails_when_warehouse_is_missing(command, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        command("check", warehouse=tmp_path)


def test_scheduled_release_keeps_previous_publication_when_check_fails(
    spark, data, tmp_path
):
    def run_release(*bodies) -> tuple:
        steps_df = scheduled_release(
            spark, data(*bodies), tmp_path / "warehouse", tmp_path / "site"
        )
        return collect_sorted_rows(
            steps_df.where("step = 'publish'"), "status", "detail"
        )[0]

    assert run_release(VALID_ELEMENTS) == ("published", None)
    index = (tmp_path / "site" / "index.json").read_text()
    assert run_release(VALID_ELEMENTS, OUT_OF_RANGE_ELEMENTS) == (
        "withheld",
        "rates_in_range",
    )
    assert (tmp_path / "site" / "index.json").read_text() == index
