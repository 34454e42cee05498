"""Generate a small synthetic study dataset of edge cases for the tests.

The data has values at and near every threshold, about 20% nulls, and duplicate rows and ids. One
hot participant id accounts for a third of each multi-row table, and every table is split across
several files.
"""

from __future__ import annotations

import random
from datetime import date, datetime

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gravida.sources.schemas import (
    CHANGE_FEED,
    CLINICAL_TABLES,
    MULTI_ROW_TABLES,
    SCHEMAS,
)
from tests.support import Study

IDS = [-7, 0, *range(1, 400), 2**31, 2**40, 2**53 + 1, 2**53 + 2, 10**17]
HOT_ID = 100

_FLAGS = [0, 0, 1, 1, 1, 9]
_DATES = [
    date(1900, 1, 1),
    date(2014, 12, 31),
    *[date(2015, 1, day) for day in range(1, 8)],
    date(2015, 12, 31),
    date(2016, 1, 1),
    date(2016, 2, 29),
    date(2016, 3, 1),
]
_TIMES = [datetime(2025, 3, 30, 2, 30, 0, micros) for micros in range(5)]

# Order matters: each column samples from the first entry whose key is a substring of its name.
_VALUES_BY_COLUMN = {
    "ethnicity": [
        "White",
        "White",
        "white",
        "Asian",
        "Asian ",
        "",
        " ",
        "Mixed/Other",
        "Ünï=%",
    ],
    "height_m": [0.0, 1.005, 1.5, 1.615, 1.7, 2.0, 165.0, 1e9],
    "bmi": [18.499, 18.5, 24.995, 25.0, 29.999, 30.0, 41.125, -3.0, 99999999.995],
    "smoking": ["Never", "Current", "current", "Current ", "ex", "EX", ""],
    "medications": [
        "None",
        "",
        'Iron, "when tired"\nand tea',
        "x" * 5000,
        "\U0001f48a",
        "ｚ",
    ],
    "alt_change": [5.89, 5.9, 50.0, 97.1, 97.11, -20.0],
    "change_percent": [20.0, 20.01, 1.005, -1.005, 35.5, 0.0],
    "calcium": [0.0, 1.6, 1.61, 1.59, 2.0, 2.5, -2.0],
    "hb_v": [10.0, 10.49, 10.5, 10.99, 11.0, 12.5, 13.0],
    "vitd_v": [0.0, 0.3, 0.15, 0.149, 64.0, 10.0, -8.0],
    "hba1c": [0, 30, 35, 40, 41, 2**31 - 1],
    "insulin_metformin": [
        *["No", "Insulin", "INSULIN ", "Insulin\t", "no insulin", "MetforminInsulin"],
        *["Metformnin", " Metformin ", "", " ", "\U0001f48aéN", "Diet"],
    ],
    "ogtt_high": _FLAGS,
    "ogtt": [7.78, 7.79, 7.785, 7.775, 4.0, 12.3],
    "gestational_age": [
        *[
            "12+3",
            " 12 + 3 ",
            "12",
            "12+",
            "12+ ",
            "+3",
            "12+3+1",
            "12.3",
            "12w3d",
            "",
            "-1+-2",
        ],
        *["012+09", "99999999999", "306783378+1", "306783378+2", "１２+３", "12\n+\t3"],
    ],
    "ga_delivery": [36.125, 39.9, 40.0, 40.1, 40.5, 41.5],
    "method": ["CRL", "BPD", "crl", "CRL ", "", "LMP"],
    "u_albumin": [0.0, 10.0, 12.0, 12.0004, 12.0005, 30.0],
    "systolic": [69, 85, 119, 120, 130, 132, 140, 180, 181, -5, 2**31 - 1],
    "diastolic": [60, 70, 79, 80, 85, 90, 120, 121, 132, -4, 2**31 - 1],
    "pulse": [0, 60, 80, 81],
    "epidural_spinal": ["No", "No", "no", "", "Epidural", "Spinal"],
    "apgar": [0, 3, 4, 6, 7, 10, 99],
    "birth_weight": [-1.0, 0.0, 0.999, 1.0, 1.5, 2.499, 2.5, 4.0, 5.999, 6.0, 3400.0],
    "info": [
        '{"name": "A \\"B\\" C", "address": {"city": "\\u00d6vra"}}',
        '{"name": null, "address": {"city": null}}',
        '{"name": {"z": 1, "a": [2]}, "address": {"city": 12}}',
        '{"Name": "A", "address": "B", "kin": {"name": "C"}}',
        '{"name": "A", "address": {"city": "B"}',
        '{"name": "A"} x',
        '[{"name": "A"}]',
        "",
    ],
    "user_id": [1, 1, 2, 3, 2**40],
}

_VALUES_BY_TYPE = {
    IntegerType: _FLAGS,
    DoubleType: [0.0, 1.005, -2.675, 70.25, 88.0],
    StringType: ["a", ""],
    DateType: _DATES,
    TimestampNTZType: _TIMES,
    LongType: IDS,
    BooleanType: [False, True],
}


def fill_with_edge_case_rows(study: Study, seed: int = 1) -> Study:
    """Populate every table of ``study`` with edge-case rows."""
    rng = random.Random(seed)
    for table in CLINICAL_TABLES:
        ids = sorted({HOT_ID, *rng.sample(IDS, len(IDS) - 20)})
        if table in MULTI_ROW_TABLES:
            ids += [HOT_ID] * 200 + rng.sample(ids, 40)
        records = [
            {**_record(rng, SCHEMAS[table]), "participant_id": key} for key in ids
        ]
        _write_input_files(
            rng, study, table, records, repeats=100 if table in MULTI_ROW_TABLES else 0
        )
    _write_input_files(
        rng, study, CHANGE_FEED, generate_edge_case_changes(rng), repeats=150
    )
    events = [
        {**_record(rng, SCHEMAS["events"]), "event_id": n // 2} for n in range(600)
    ]
    events += [
        {"event_id": 1, "user_id": 1, "value": float(non_finite)}
        for non_finite in ("nan", "inf", "-inf")
    ]
    _write_input_files(rng, study, "events", events, repeats=100)
    return study


def generate_edge_case_changes(rng: random.Random) -> list[dict]:
    """Generate change records with valid and invalid operations for existing, new and null ids."""
    operations = [
        *["INSERT", "UPDATE", "DELETE"] * 4,
        None,
        "update",
        "INSERT ",
        "TRUNCATE",
    ]
    participant_ids = [*IDS, *range(500, 560), *[HOT_ID] * 250, *[None] * 60]
    return [
        {
            **_record(rng, SCHEMAS[CHANGE_FEED]),
            "change_id": change_id,
            "participant_id": rng.choice(participant_ids),
            "op": rng.choice(operations),
            "via_view": rng.random() < 0.3,
            "received_at": rng.choice(_TIMES),
        }
        for change_id in [-(2**63), *rng.sample(range(-1000, 10**6), 1200), 2**63 - 1]
    ]


def _record(rng: random.Random, schema: StructType) -> dict:
    return {
        field.name: None if rng.random() < 0.2 else _random_value(rng, field)
        for field in schema
    }


def _random_value(rng: random.Random, field: StructField):
    if isinstance(field.dataType, StructType):
        return _record(rng, field.dataType) if rng.random() < 0.9 else {}
    name_matches = (
        values
        for substring, values in _VALUES_BY_COLUMN.items()
        if substring in field.name
    )
    return rng.choice(next(name_matches, _VALUES_BY_TYPE[type(field.dataType)]))


def _write_input_files(
    rng: random.Random, study: Study, table: str, records: list, repeats: int
) -> None:
    records = records + rng.choices(records, k=repeats)
    rng.shuffle(records)
    for file_index in range(3):
        study.add(table, records[file_index::3])
