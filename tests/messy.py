"""A small test dataset with many kinds of data quality issue. All of it is synthetic, including malformed responses."""

import random
from datetime import UTC, datetime, timedelta

from tallyhouse.domain import (
    ALL_INDUSTRIES,
    EMPLOYMENT,
    LABOUR_FORCE,
    NATION,
    RATE_INDICATORS,
    UNEMPLOYMENT,
)
from tests.builders import (
    make_series_info,
    element,
    landed,
    month,
    point,
    make_response,
    series,
)

GEOGRAPHIES = (
    NATION,
    'Île "Nord", basse',
    "eastmark ",
    "EASTMARK",
    "東区\nsecond line",
    "#7 back\\slash",
)
INDUSTRIES = {
    "Fishing, farming": "Goods",
    "Éducation": "Services",
    "Trade": "Services",
    "zoo keeping": None,
}
TYPICAL_VALUES = {
    LABOUR_FORCE: 200.0,
    UNEMPLOYMENT: 20.0,
    EMPLOYMENT: 180.0,
    **dict(zip(RATE_INDICATORS, (10.0, 60.0, 54.0))),
}
HOT_SERIES = 3
TWIN = 901
UNLOADED = 902
UNCATALOGUED = 903
EDGE_CASE_VALUES = (None, None, 0.0, -0.0, -1.5, 100.0, 150.25, 0.05)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    catalog = _make_catalog()
    ledger, observations = _make_history(rng, catalog)
    return {
        "series_catalog": catalog,
        "next_catalog": _make_next_catalog(catalog),
        "observations": observations,
        "partner_catalog": _make_partner_catalog(catalog),
        "partner_observations": observations,
        "load_batches": ledger,
        "api_responses": _make_responses(rng, catalog),
        "series_info": _make_series_info(catalog),
        "catalog_configs": _make_configs(),
        "stored_facts": _make_stored_facts(rng),
        **_make_dimensions(),
    }


def _make_catalog() -> list[dict]:
    rows = []
    for geo_index, geography in enumerate(GEOGRAPHIES):
        rows += [
            series(100 * geo_index + n, indicator, geography)
            for n, indicator in enumerate(TYPICAL_VALUES)
        ]
        industries = list(INDUSTRIES.items())[: geo_index % 5]
        rows += [
            series(
                100 * geo_index + 10 + n,
                EMPLOYMENT,
                geography,
                name,
                sector=sector,
                naics_code=str(n + geo_index // 4),
            )
            for n, (name, sector) in enumerate(industries)
        ]
    duplicate_series = [
        series(TWIN, geography=GEOGRAPHIES[1]),
        series(904, EMPLOYMENT, GEOGRAPHIES[3], "Trade"),
    ]
    return [
        *rows,
        *duplicate_series,
        series(UNLOADED, geography="Nowhere"),
        series(905, "Vacancy rate", "EASTMARK", is_rate=True),
    ]


def _make_next_catalog(catalog: list[dict]) -> list[dict]:
    """Drop one region, rename one, merge one into another, and add an industry with conflicting NAICS codes."""
    geography_renames = {GEOGRAPHIES[1]: "Île du Nord", GEOGRAPHIES[2]: GEOGRAPHIES[3]}
    retained_rows = [row for row in catalog if row["geography"] != GEOGRAPHIES[4]]
    new_rows = [
        series(vector_id, EMPLOYMENT, "Retired", "Mining", naics_code=str(vector_id))
        for vector_id in (UNCATALOGUED, 906)
    ]
    return [
        *(
            {
                **row,
                "geography": geography_renames.get(row["geography"], row["geography"]),
            }
            for row in retained_rows
        ),
        *new_rows,
    ]


def _make_partner_catalog(catalog: list[dict]) -> list[dict]:
    """Assign series to three nations: one with a single region, one with three, and one without national series."""
    nation_by_geography = dict(
        zip(GEOGRAPHIES, [NATION, NATION, *[GEOGRAPHIES[3]] * 4])
    )
    return [
        {**row, "nation": nation_by_geography.get(row["geography"], "Elsewhere")}
        for row in catalog
    ]


def _random_value(rng: random.Random, row: dict) -> float | None:
    baseline = (
        TYPICAL_VALUES.get(row["indicator"], 3.0)
        if row["industry"] == ALL_INDUSTRIES
        else 45.0
    )
    draw = rng.random()
    if draw < 0.08:
        return rng.choice(EDGE_CASE_VALUES)
    return baseline if draw < 0.7 else round(baseline + rng.randint(-7, 7) / 10, 1)


def _make_history(
    rng: random.Random, catalog: list[dict]
) -> tuple[list[dict], list[dict]]:
    ledger, observations = [], []
    published_series = [
        row
        for row in [*catalog, series(UNCATALOGUED, geography=NATION)]
        if row["vector_id"] != UNLOADED
    ]
    for batch_index in range(30):
        batch_id, geography = (
            5_000_000_000 + batch_index**2,
            GEOGRAPHIES[batch_index % len(GEOGRAPHIES)],
        )
        started_at = datetime(2024, 4, 7, 23, 50, tzinfo=UTC) + timedelta(
            days=batch_index * 14, seconds=batch_index / 8
        )
        is_full = batch_index < len(GEOGRAPHIES) or batch_index % 7 == 0
        if batch_index != 11:
            ledger.append(_make_ledger_row(rng, batch_id, started_at, is_full))
        latest_month = started_at.month - 1 + 12 * (started_at.year - 2025)
        for row in published_series:
            if row["geography"] == geography or row["vector_id"] == HOT_SERIES:
                periods = (
                    month(latest_month - lag) for lag in range(135 if is_full else 36)
                )
                observations += (
                    _make_version(rng, batch_id, row, period)
                    for period in periods
                    if rng.random() > 0.02
                )
    empty_batches = [
        _make_ledger_row(
            rng, 6_000_000_000 + n, datetime(2025, 6, 2, tzinfo=UTC), False
        )
        for n in range(5)
    ]
    return [*ledger, *empty_batches], [*observations, *rng.choices(observations, k=400)]


def _make_ledger_row(
    rng: random.Random, batch_id: int, started_at: datetime, is_full: bool
) -> dict:
    duration = rng.choice(
        [timedelta(minutes=15, microseconds=250)] * 7 + [timedelta(days=50), None]
    )
    return {
        "batch_id": batch_id,
        "started_at": started_at,
        "finished_at": duration and started_at + duration,
        "mode": "full" if is_full else "incremental",
        "latest_n": 1000 if is_full else 36,
        "status": rng.choice(["succeeded"] * 8 + ["failed", "running"]),
    }


def _make_version(rng: random.Random, batch_id: int, row: dict, period) -> dict:
    release_time = datetime(2024, 3, 31, 2, 30) + timedelta(days=rng.randrange(12) * 30)
    return landed(
        batch_id,
        row["vector_id"],
        period.replace(day=15) if rng.random() < 0.01 else period,
        _random_value(rng, row),
        status_code=rng.choice([0] * 30 + [7, None]),
        symbol_code=rng.choice([0] * 30 + [1, None]),
        decimals=rng.choice([1, None]),
        release_time=rng.choice([release_time] * 9 + [None]),
    )


def _make_responses(rng: random.Random, catalog: list[dict]) -> list[dict]:
    def make_valid_responses(fetch_id: int, num_periods: int) -> list[dict]:
        release_fields = {"releaseTime": f"2025-07-{fetch_id + 1:02}T08:30"}
        dates = [
            month(7).replace(day=9),
            *(month(7 - lag) for lag in range(num_periods)),
        ]
        elements = [
            element(
                row["vector_id"],
                *(
                    point(day, _random_value(rng, row), **release_fields)
                    for day in dates
                ),
            )
            for row in [*rng.sample(catalog, 25), series(UNCATALOGUED)]
        ]
        return [
            make_response(fetch_id, [series_element], index)
            for index, series_element in enumerate(elements)
        ]

    valid_element = element(1, point(month(7), 1))
    rows = [
        make_response(
            1, [element(UNCATALOGUED, *(point(month(-lag), 2) for lag in range(40)))]
        ),
        make_response(2, '[{"status": "SUCCESS", "object": {"vectorId": 1, "vectorDa'),
        *make_valid_responses(3, 50),
        make_response(
            4, [valid_element, {"status": "FAILED", "object": "no such series"}, {}]
        ),
        *make_valid_responses(5, 5),
        *(make_response(6, [valid_element], index) for index in range(2)),
        make_response(7, [element(1, {"value": 1}), element(None, point(month(1), 1))]),
        *make_valid_responses(8, 45),
        make_response(9, []),
        *make_valid_responses(10, 38),
        *(
            make_response(11, body, index)
            for index, body in enumerate([None, "", "<html>", "{}", "[1]"])
        ),
    ]
    for row in rows:
        row["received_at"] += (timedelta(0), timedelta(days=3), timedelta(hours=12))[
            row["response_id"] % 1000 % 3
        ]
    return [*rows, *rng.sample(rows, 12)]


def _make_series_info(catalog: list[dict]) -> list[dict]:
    rows = [
        row
        for fetch_id in (1, 2, 3, 4, 6, 7, 8, 10, 11)
        for row in make_series_info(fetch_id, catalog)
    ]
    _, failed_row, null_status_row, null_title_row, uppercase_title_row, *valid_rows = (
        make_series_info(5, catalog)
    )
    invalid_rows = [
        {**failed_row, "status": "FAILED"},
        {**null_status_row, "status": None},
        {**null_title_row, "series_title": None},
        {
            **uppercase_title_row,
            "series_title": uppercase_title_row["series_title"].upper(),
        },
        {**valid_rows[0], "info_id": 5999, "series_title": "the later answer counts"},
    ]
    ignorable_rows = [
        {**rows[0], "info_id": 1, "status": "FAILED"},
        {"info_id": 2, "fetch_id": 3},
        rows[5],
    ]
    return [*rows, *valid_rows, *invalid_rows, *ignorable_rows]


def _make_configs() -> list[dict]:
    def make_labour_force_section(*vector_ids, indicator="Employment rate") -> dict:
        entries = [
            {"vector_id": vector_id, "geography": "Westmark", "indicator": indicator}
            for vector_id in vector_ids
        ]
        return {"labour_force": {"table_id": "T1", "series": entries}}

    def make_industry_section(*vector_ids, geography="Westmark") -> dict:
        entries = [
            {"vector_id": vector_id, "industry": "Trade", "naics": "41", "sector": None}
            for vector_id in vector_ids
        ]
        section = {
            "table_id": "T2",
            "geography": geography,
            "indicator": EMPLOYMENT,
            "series": entries,
        }
        return {"employment_by_industry": section}

    configs = [
        {**make_labour_force_section(1001, 1002), **make_industry_section(1003)},
        make_labour_force_section(1004, indicator="employment RATE"),
        {**make_labour_force_section(1005), **make_industry_section(1005)},
        make_industry_section(1006, UNCATALOGUED),
        make_industry_section(UNCATALOGUED, geography=None),
        make_labour_force_section(None, None, HOT_SERIES),
        {
            "labour_force": {"table_id": None, "series": None},
            **make_industry_section(1007),
        },
        {"labour_force": {"table_id": "T1", "series": [None]}},
        make_labour_force_section(),
        {},
    ]
    return [
        {"config_id": config_id, **sections}
        for config_id, sections in enumerate(configs, 1)
    ]


def _make_stored_facts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "vector_id": vector_id,
            "date_key": date_key,
            "geography_key": rng.choice([10] * 8 + [None, 99]),
            "indicator_key": rng.choice([1] * 8 + [3, 99]),
            "industry_key": rng.choice([5] * 8 + [None, -1]),
            "value": rng.choice([10.0, 10.0, 20.0, None]),
            "status_code": 0,
            "symbol_code": 0,
            "release_time": datetime(2023, 1, 6, 8, 30),
            "first_loaded_batch": rng.choice([1, None]),
            "last_changed_batch": rng.choice([2, None]),
        }
        for vector_id in (1, HOT_SERIES, 103, 777)
        for date_key in (*range(202_200, 202_214), 99_912, -5)
    ]
    return [*rows, *rng.choices(rows, k=9)]


def _make_dimensions() -> dict[str, list[dict]]:
    geographies = (*GEOGRAPHIES[:3], "Retired")
    indicators = (*RATE_INDICATORS[:2], EMPLOYMENT, UNEMPLOYMENT)
    return {
        "dim_geography": [
            {"geography_key": 10 * n, "geography_name": name}
            for n, name in enumerate(geographies, 1)
        ],
        "dim_indicator": [
            {
                "indicator_key": 2 * n + 1,
                "indicator_name": name,
                "unit": "Percent",
                "is_rate": n != 1,
            }
            for n, name in enumerate(indicators)
        ],
        "dim_industry": [
            {"industry_key": 5, "industry_name": ALL_INDUSTRIES},
            {
                "industry_key": 8,
                "industry_name": "Fishing, farming",
                "naics_code": "0",
                "sector": None,
            },
        ],
    }
