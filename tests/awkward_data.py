"""Small edge-case datasets for tests. All data, including the corrupted text, is synthetic."""

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta

from meterworks.schema import MEASURES, MODEL_COLUMNS, POWER
from tests.building import make_raw_row, reading, make_version_row

# Daylight saving time starts on these dates in the test session's time zone, skipping 02:00-03:00.
DST_TRANSITION = datetime(2024, 3, 31, 2)
FEED_DST_TRANSITION = datetime(2025, 3, 30, 2)

MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "?",
        " ? ",
        "??",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1,5",
        "1.2.3",
        "1 5",
    ),
    *(
        "1.5 kW",
        "１.５",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        ".",
        "+",
        "e5",
        "1e",
        "\x011",
        "\xa01",
        '"1"',
    ),
    *(
        "\\",
        "FAULT " * 900,
        "9" * 400,
        " 1.5 ",
        "\t2\x0b",
        "+3",
        "-0",
        ".5",
        "5.",
        "1E-2",
    ),
    "1e-999",
)
EDGE_CASE_DATES = (
    *(
        None,
        "",
        "?",
        "31/4/2024",
        "29/2/2023",
        "29/2/2024",
        "01/02/2024",
        " 1/2/2024",
        "1/2/2024 ",
    ),
    *(
        "1/2/24",
        "2024-02-01",
        "0/0/0000",
        "1/1/0000",
        "1/13/2024",
        "001/2/2024",
        "１/2/2024",
    ),
)
EDGE_CASE_TIMES = (
    *(
        None,
        "",
        "?",
        "24:00:00",
        "23:59:60",
        "9:61:00",
        "9:5:00",
        "09:05",
        "9.05.00",
        "00:00:00",
    ),
    *(" 9:05:00", "9:05:00 ", "9:05:00.5", "9:05:00Z", "23:59:59"),
)


def history(rng: random.Random) -> list[dict]:
    """Generate readings for high-frequency, sparse, constant-power, null-power and normal meters."""
    rows = [
        *_generate_readings(
            rng, 1, DST_TRANSITION - timedelta(minutes=1), 500, seconds=0.35
        ),
        *_generate_readings(
            rng, 1, DST_TRANSITION + timedelta(hours=23, minutes=59), 100, seconds=0.7
        ),
        *_generate_readings(
            rng, 2, DST_TRANSITION - timedelta(days=2), 320, minutes=15
        ),
        *_generate_readings(rng, 3, datetime(2023, 5, 1), 300, hours=29),
        *_generate_readings(rng, -4, datetime(2024, 2, 29, 12), 150, seconds=0),
        *_generate_readings(rng, 5, DST_TRANSITION, 1, minutes=1),
        *(
            row | {POWER: 0.1}
            for row in _generate_readings(rng, 6, DST_TRANSITION, 130, minutes=1)
        ),
        *(
            row | {POWER: None}
            for row in _generate_readings(rng, 7, DST_TRANSITION, 3, minutes=1)
        ),
        *(
            row | {POWER: -0.0}
            for row in _generate_readings(rng, 8, DST_TRANSITION, 6, minutes=5)
        ),
    ]
    rows += rng.sample(rows, 30) + [
        row | {POWER: 9.5} for row in rng.sample(rows[:900], 9)
    ]
    rng.shuffle(rows)
    return [
        _maybe_inject_fault(rng, row) | {"reading_id": reading_id}
        for reading_id, row in enumerate(rows, -20)
    ]


def feed(rng: random.Random, history_rows: list[dict]) -> list[dict]:
    """Generate on-time, simultaneous, late, early and duplicate deliveries.

    Late deliveries include delays of exactly one day and of years.
    """
    start = FEED_DST_TRANSITION - timedelta(days=1)
    rows = [
        *_generate_readings(
            rng, 1, FEED_DST_TRANSITION - timedelta(minutes=1), 300, seconds=0.5
        ),
        *_generate_readings(rng, 2, start, 330, minutes=15),
        *(
            row | {POWER: 0.1}
            for row in _generate_readings(rng, 6, FEED_DST_TRANSITION, 50, minutes=1)
        ),
        *(
            row | {POWER: 7.0}
            for row in _generate_readings(rng, 9, datetime(2025, 3, 31), 70, minutes=30)
        ),
    ]
    day = timedelta(days=1)
    delays = [timedelta(minutes=5)] * 12 + [
        day,
        day + timedelta(microseconds=1),
        3 * day,
        -day,
    ]
    rows = [row | {"arrived_at": row["ts"] + rng.choice(delays)} for row in rows]
    rows += [row | {POWER: 8.0} for row in rng.sample(rows, 10)]
    rows += [row | {"arrived_at": start + 5 * day} for row in rng.sample(rows, 20)]
    rows += [
        row | {"arrived_at": start + rng.randrange(6) * day}
        for row in history_rows[:60]
    ]
    rows.append(reading(0, arrived_at=start, ts=datetime(2031, 1, 1)))
    rng.shuffle(rows)
    rows = [
        _maybe_inject_fault(rng, row) | {"reading_id": reading_id}
        for reading_id, row in enumerate(rows)
    ]
    return rows + rng.sample(rows, 40) + [rows[0]] * 200


def versions() -> list[dict]:
    """Return model versions saved during the feed: two tied, one out of order and two invalid."""
    return [
        make_version_row(
            1, saved_at=FEED_DST_TRANSITION - timedelta(hours=20), intercept=0.0123457
        ),
        make_version_row(
            3, saved_at=FEED_DST_TRANSITION + timedelta(minutes=5), threshold=2.0
        ),
        make_version_row(
            2, saved_at=FEED_DST_TRANSITION + timedelta(minutes=5), intercept=1.0
        ),
        make_version_row(
            5, saved_at=FEED_DST_TRANSITION, intercept=-0.2718281, w_voltage=0.00101317
        ),
        make_version_row(
            6, saved_at=FEED_DST_TRANSITION + timedelta(days=1), w_voltage=math.nan
        ),
        make_version_row(
            7, saved_at=FEED_DST_TRANSITION + timedelta(days=1), threshold=math.inf
        ),
    ]


def raw_readings(rng: random.Random) -> list[dict]:
    """Generate valid raw rows, some duplicates, and rows covering each edge-case value."""
    valid_rows = [
        _to_raw_row(row)
        for row in _generate_readings(rng, 1, DST_TRANSITION, 200, hours=19)
    ]
    return [
        *valid_rows,
        *valid_rows[:5],
        *(
            make_raw_row(text, meter_id=2)
            for text in (*EDGE_CASE_NUMBERS, "1;2", "1.5\r\n", "a\nb")
        ),
        *(
            make_raw_row(text, meter_id=meter_id)
            for text in ("12", "12.001", "19")
            for meter_id in (3, 1, 1)
        ),
        *(make_raw_row(sub_metering_3=text) for text in EDGE_CASE_NUMBERS),
        *(make_raw_row(date_text=text) for text in (*EDGE_CASE_DATES, "1/2/2024\n")),
        *(make_raw_row(time_text=text) for text in EDGE_CASE_TIMES),
        make_raw_row("?", meter_id=4, date_text="x"),
    ]


def incoming_files(rng: random.Random) -> list[dict]:
    """Generate streaming input files with every line-ending style and various malformed records."""
    rows = _generate_readings(rng, 1, FEED_DST_TRANSITION, 40, minutes=7)
    records = [
        [row["ts"].isoformat(), *(str(row[name]) for name in MODEL_COLUMNS)]
        for row in rows
    ]

    def replace_field(position: int, text: str) -> str:
        return ",".join([*records[0][:position], text, *records[0][position + 1 :]])

    numbers = [text for text in EDGE_CASE_NUMBERS if text is not None]
    integers = (
        "7.0",
        " +7 ",
        "-0",
        "2147483647",
        "2147483648",
        "1e1",
        "",
        "\t7",
        "７",
        "007",
    )
    edge_case_lines = [
        *(replace_field(position, text) for position in (1, 2, 7) for text in numbers),
        *(replace_field(position, text) for position in (8, 11) for text in integers),
        *(
            replace_field(0, text)
            for text in ("", " ", " noon ", '"', '""', 'a"b\\', "#", "null")
        ),
        *(
            replace_field(1, text)
            for text in ("6.5625", "-6.5625", "-0.0001", "12345678.9", "5")
        ),
    ]
    header = ",".join(("ts", *MODEL_COLUMNS))
    lines = [",".join(record) for record in records]
    return _to_file_rows(
        [
            *_make_edge_case_file_bodies(header, lines, ","),
            "\n".join([header, *edge_case_lines]),
            "\n".join(lines),
        ]
    )


def _generate_readings(
    rng: random.Random, meter_id: int, start: datetime, count: int, **step: float
) -> Iterator[dict]:
    """Yield readings with power correlated to current, plus random surges and outliers."""
    is_surge = False
    for i in range(count):
        ts = start + i * timedelta(**step)
        is_surge = rng.random() < (0.6 if is_surge else 0.015)
        current = round(rng.uniform(40, 50) if is_surge else rng.uniform(-1, 9), 1)
        voltage = round(rng.gauss(235, 3), 2)
        fault_offset = 3 if rng.random() < 0.02 else 0
        yield reading(
            0,
            round(current * voltage / 1000 + rng.gauss(fault_offset, 0.05), 3),
            meter_id=meter_id,
            ts=ts,
            voltage=voltage,
            global_intensity=current,
            global_reactive_power=round(rng.random() / 3, 3),
            sub_metering_1=float(rng.randrange(30)),
            sub_metering_3=rng.choice([0.0, -0.0, 17.0]),
            hour_of_day=ts.hour,
            day_of_week=ts.isoweekday() % 7 + 1,
            month_of_year=ts.month,
            is_weekend=int(ts.isoweekday() > 5),
        )


def _maybe_inject_fault(rng: random.Random, row: dict) -> dict:
    faults = [
        {"ts": None},
        {POWER: rng.choice(MISSING_VALUES)},
        {rng.choice(MEASURES): rng.choice(MISSING_VALUES)},
        {"hour_of_day": rng.choice([None, 24])},
    ]
    return row | rng.choice(faults) if rng.random() < 0.06 else row


def _to_raw_row(row: dict) -> dict:
    ts = row["ts"]
    ts_fields = {
        "date_text": f"{ts.day}/{ts.month}/{ts.year}",
        "time_text": f"{ts.hour}:{ts:%M:%S}",
    }
    return (
        {"meter_id": row["meter_id"]}
        | ts_fields
        | {name: str(row[name]) for name in MEASURES}
    )


def _make_edge_case_file_bodies(
    header: str, lines: list[str], separator: str
) -> list[str]:
    ragged = [
        lines[0] + separator,
        lines[1] + separator * 30_000,
        lines[2].rsplit(separator, 2)[0],
    ]
    return [
        *(["\n".join([header, *lines]) + "\n"] * 4),
        "\ufeff" + "\r\n".join([header, *lines]),
        "\ufeff\n  \r" + "\r".join([header, "", *lines, "   "]),
        "\n".join(
            [header, *ragged, header, lines[3], lines[3], separator, lines[4][:25]]
        ),
        *("", "", "\ufeff", "\n \n", header),
    ]


def _to_file_rows(bodies: list[str]) -> list[dict]:
    """Build one row per file body.

    The first two share an arrival time, the third arrives earlier, and the fourth is from a
    different meter.
    """
    return [
        {
            "file_id": file_id,
            "meter_id": 2**40 if file_id == 2 else 1,
            "arrived_at": DST_TRANSITION - timedelta(hours=max(file_id, 0)),
            "body": body,
        }
        for file_id, body in enumerate(bodies, start=-1)
    ]
