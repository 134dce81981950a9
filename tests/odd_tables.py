"""Small tables full of awkward rows. All values are made up for the tests, the corrupted ones on purpose.

The times straddle the night in which the test session's zone skips an hour.
"""

import json
import random
from datetime import datetime, timedelta

from curbside.schema import BOROUGHS, FIELDS, VALUE_FIELDS

START = datetime(2024, 1, 28)
DST_GAP_START = datetime(2024, 3, 10, 2)
HOTSPOT_COORDINATES = (40.75, -73.99)

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
HIGH_CODE_POINT_CHARS = ["\U0001f6a7", "￥"]

FIELD_CHOICES = {
    "agency": ["A", "A", "B", "a", "", None],
    "agency_name": [
        "Alpha",
        "Alpha",
        "Beta",
        "alpha",
        "",
        None,
        *HIGH_CODE_POINT_CHARS,
    ],
    "complaint_type": [
        *["Noise"] * 8,
        *[
            "noise",
            "Nois",
            "No  ise",
            "Leak 1",
            "Leak 2",
            "Leak 12",
            "",
            None,
            "é",
            "e",
        ],
        *HIGH_CODE_POINT_CHARS,
    ],
    "descriptor": [
        *[
            "Loud",
            "",
            None,
            'He said "no", twice\r\nand left\\',
            " padded\t",
            "需要翻译",
        ],
        *["\\N", "null", "#1", '"', "\r"],
    ],
    "status": ["Closed", "Closed", "Closed", "Open", "closed", "", None],
    "borough": [*BOROUGHS[:3], BOROUGHS[0], "Bronx", "", None],
    "incident_zip": [
        "01234",
        "01234",
        "10001",
        "10002",
        "1234",
        "12345\n",
        "１２３４５",
        "",
        None,
    ],
}
COORDINATES = [
    *[HOTSPOT_COORDINATES] * 6,
    *[(40.7501, -73.99), (40.7506, -73.9905), (40.76, -73.98)],
    *[(0.0, 0.0), (-0.0, 5.0), (0.0, 5.0), (90.0, -180.0), (-73.9, 40.7), (91.0, 0.0)],
    *[(None, -73.9), (None, None), (float("nan"), 1.0), (1.0, float("inf"))],
]
CURSORS = {
    1: None,
    2: "\ufeff 2024-03-10T02:30:00.9\n",
    4: "",
    5: "2024-03-0",
    9: "2024-03-09T21:00-05:00",
    12: "2024-03-09T21:00:00.5-05:00",
}
EMPTY_RUN_ID = 5


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of all five input tables, keyed by table name."""
    rng = random.Random(seed)
    keys = [0, -7, 2**53 + 1, *range(1, 600)]
    stored_rows = [
        {
            "unique_key": key,
            **_random_field_values(rng),
            "loaded_at": _random_timestamp(rng) + timedelta(days=rng.choice([0, 50])),
        }
        for key in keys[:500]
    ]
    latest_values = {
        row["unique_key"]: {name: row[name] for name in VALUE_FIELDS}
        for row in stored_rows
    }

    def generate_next_version(key: int) -> dict:
        latest_values[key] = _mutate_values(
            rng, latest_values.get(key) or _random_field_values(rng)
        )
        return {"unique_key": key, **latest_values[key]}

    staged_rows = []
    raw_rows = []
    pages = []
    runs = []
    for run_id, cursor in CURSORS.items():
        started_at = datetime(2024, 4, 22) + timedelta(days=run_id)
        runs.append({"run_id": run_id, "started_at": started_at, "cursor_text": cursor})
        if run_id == EMPTY_RUN_ID:
            continue
        batch_keys = keys[:20] + rng.sample(keys[20:], 60)
        batch = [
            {
                **generate_next_version(key),
                "run_id": run_id,
                "staged_at": started_at + timedelta(seconds=rng.randrange(9)),
            }
            for key in batch_keys
        ]
        staged_rows += batch + [batch[0]] * 30
        # Permute the IDs so that run order cannot be inferred from them.
        for key in rng.choices(batch_keys, k=100):
            metadata = {
                "record_id": len(raw_rows) * 7 % 503,
                "run_id": run_id,
                "landed_at": _random_timestamp(rng),
            }
            raw_rows.append(
                {**metadata, **_to_raw_strings(rng, generate_next_version(key))}
            )
        for _ in range(8):
            body = _random_response_body(
                rng,
                [
                    _to_raw_strings(rng, generate_next_version(key))
                    for key in rng.choices(batch_keys, k=6)
                ],
            )
            for _ in range(rng.choice([1, 1, 3])):
                pages.append(
                    {
                        "page_id": len(pages) * 7 % 211,
                        "run_id": run_id,
                        "fetched_at": _random_timestamp(rng),
                        "body": body,
                    }
                )
    return {
        "service_requests": stored_rows,
        "staged_requests": staged_rows,
        "raw_requests": raw_rows,
        "api_pages": pages,
        "load_runs": runs,
    }


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.3:
        minutes = rng.choice([-30, 0, 30, 90])
        microseconds = rng.choice([0, 0, 1, 999_999])
        return DST_GAP_START + timedelta(minutes=minutes, microseconds=microseconds)
    days = rng.choice([*range(38), 39, 42, 43])
    hours = rng.choice([0, 6, 12, 23])
    return START + timedelta(days=days, hours=hours, milliseconds=rng.choice([0, 500]))


def _random_field_values(rng: random.Random) -> dict:
    created_date = _random_timestamp(rng)
    valid_closed_date = created_date + timedelta(hours=rng.expovariate(0.02))
    closed_date = rng.choice(
        [None, created_date, datetime(1970, 1, 1), *[valid_closed_date] * 4]
    )
    latitude, longitude = rng.choice(COORDINATES)
    string_fields = {
        name: rng.choice(options) for name, options in FIELD_CHOICES.items()
    }
    return {
        "created_date": created_date,
        "closed_date": closed_date,
        **string_fields,
        "latitude": latitude,
        "longitude": longitude,
    }


def _mutate_values(rng: random.Random, values: dict) -> dict:
    replacements = _random_field_values(rng)
    return {
        **values,
        **{
            name: replacements[name]
            for name in rng.sample(VALUE_FIELDS, rng.choice([0, 0, 1, 3, 11]))
        },
    }


def _to_raw_strings(rng: random.Random, row: dict) -> dict:
    def format_value(name: str, value: object) -> str | None:
        if name == "unique_key":
            parseable_strings = [f"{value}"] * 5 + [f"{value}.0", f"{value}0e-1"]
            return rng.choice(
                [*parseable_strings, f"{value}.5", "0", "0", "", "inf", None]
            )
        if isinstance(value, datetime):
            with_utc_offset = (
                value + timedelta(hours=5, minutes=30)
            ).isoformat() + "+05:30"
            parseable_strings = [value.isoformat()] * 5 + [
                f"{value}Z",
                with_utc_offset,
                f"{value:%Y-%m-%d}",
            ]
            return rng.choice([*parseable_strings, "2024-02-30", "2024", None])
        return None if value is None else str(value)

    raw_values = {name: format_value(name, row[name]) for name in FIELDS}
    return {
        name: value and rng.choice([value] * 4 + [f"\xa0{value}\n"])
        for name, value in raw_values.items()
    }


def _random_response_body(rng: random.Random, records: list[dict]) -> str | None:
    elements = [
        {name: value for name, value in record.items() if rng.random() < 0.95}
        for record in records
    ]
    schema_drift_record = {"Borough": True, "geo": {"a": [1]}, "latitude": 0.0}
    for malformed_element in rng.sample(
        [None, 5, '{"unique_key": "1"}', [records[0]], {}, schema_drift_record], 2
    ):
        elements.insert(rng.randrange(len(elements) + 1), malformed_element)
    envelopes = [
        {"results": elements},
        {"rows": [{}], "data": elements},
        {"results": 1, "rows": elements},
    ]
    payload = rng.choice([elements] * 3 + envelopes)
    body = json.dumps(
        payload, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [body] * 12
        + [body[:-2], body + " x", None, "", '{"results": []}', '{"error": 1}', "7"]
    )
