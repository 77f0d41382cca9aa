"""Edge-case input tables that still satisfy their key constraints.

All data is synthetic, including the deliberately corrupted CSV lines.
"""

import csv
import io
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from blocktime.schema import RECORD_COLUMNS

# The last two sort differently by code point than by UTF-16 code unit.
AIRLINES = [
    "Alder Air",
    "Birch, Inc.",
    'The "Cedar" Line',
    "Élan",
    "\uff21ir",
    "\U0001d400ir",
]
AIRPORTS = ["AAA", "BBB", "CCC", "A-A", "A", "aaa"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " AAA",
    "E\u0301lan",
    "null",
    "it's",
    "back\\slash",
    "x" * 3000,
]
EDGE_CASE_TIMES = [
    None,
    -5,
    -100,
    0,
    59,
    60,
    1275,
    2359,
    2400,
    2599,
    2600,
    2**31 - 1,
    -(2**31),
]
EDGE_CASE_VALUES = {
    "fl_date": [
        None,
        date(1, 1, 1),
        date(1582, 10, 10),
        date(1969, 12, 31),
        date(9999, 12, 31),
    ],
    "airline": EDGE_CASE_TEXTS,
    "fl_number": [None, 0, -1, 2**63 - 1, 2**63 - 2],
    "origin": EDGE_CASE_TEXTS,
    "dest": EDGE_CASE_TEXTS,
    "crs_dep_time": EDGE_CASE_TIMES,
    "dep_time": [None, nan, -0.0, 0.0],
    "dep_delay": [None, nan, -inf],
    "crs_arr_time": EDGE_CASE_TIMES,
    "arr_delay": [None, nan, 15.0, 15.5, inf, -inf],
    "cancelled": [None, nan, 1.0, 2.0, -0.0],
    "diverted": [None, nan, 1.0, -1.0],
    "crs_elapsed_time": [None, nan, 0.0, -30.0, 10.0, 11.0, 1e12, inf],
    "distance": [None, nan, 0.0, -100.0, 10.0, 250.5, 10000.0, 1e12, inf],
}

HOT_FLIGHT_ID = 2**40


def _make_record(rng: Random) -> dict:
    """Generate a flight record. About 40% share one departure and 20% get an edge-case value."""
    distance = rng.choice(
        [120.0, 250.0, 500.0, 750.0, 1000.0, 1500.0, 2000.0, 2500.0, 3000.0]
    )
    record = {
        "fl_date": date(2023, 12, 20) + timedelta(rng.randrange(75)),
        "airline": rng.choice(AIRLINES),
        "fl_number": rng.randrange(1, 50),
        "origin": rng.choice(AIRPORTS),
        "dest": rng.choice(AIRPORTS),
        "crs_dep_time": 100 * rng.randrange(24) + rng.choice([0, 20, 29, 30, 50, 59]),
        "dep_time": 900.0,
        "dep_delay": float(rng.randrange(-5, 30)),
        "crs_arr_time": 100 * rng.randrange(24),
        "arr_delay": float(rng.randrange(-20, 30)),
        "cancelled": 0.0,
        "diverted": 0.0,
        "crs_elapsed_time": 30 + distance / 8,
        "distance": distance,
    }
    if rng.random() < 0.4:
        record.update(fl_date=date(2024, 2, 29), airline=AIRLINES[0], crs_dep_time=950)
        record.update(origin="AAA", dest="BBB")
    while rng.random() < 0.2:
        column = rng.choice(RECORD_COLUMNS)
        record[column] = rng.choice(EDGE_CASE_VALUES[column])
    return record


def _make_updates(rng: Random, flight_ids: list[int]) -> list[dict]:
    target_ids = (
        [HOT_FLIGHT_ID] * 100 + flight_ids[:120] + list(range(10**6, 10**6 + 60))
    )
    updates = [
        {
            "update_id": update_id,
            "flight_id": rng.choice(target_ids),
            "issued_at": datetime(2024, 3, 1)
            + timedelta(microseconds=rng.randrange(4)),
            **_make_record(rng),
        }
        for update_id in rng.sample(range(-(2**40), 2**40), 500)
    ]
    updates += rng.choices(updates, k=100) + updates[:1] * 300
    rng.shuffle(updates)
    return updates


def _make_predictions(rng: Random, flight_ids: list[int]) -> list[dict]:
    score_generators = {
        "fine": rng.random,
        "coarse": lambda: rng.randrange(0, 101, 5) / 100,
        "constant": lambda: 0.55,
        "signed zero": lambda: rng.choice([0.0, -0.0, 1.0]),
        "only on time": rng.random,
        "only delayed": lambda: 0.01,
        "silent": lambda: None,
        "": lambda: rng.choice([None, nan, inf, -inf, 0.3]),
    }
    delays_by_model = {"only on time": [None, 15.0], "only delayed": [nan, 16.0]}
    rows = []
    for prediction_id in range(1500):
        model = rng.choice(["fine", "fine", "fine", *score_generators])
        score = score_generators[model]()
        delays = delays_by_model.get(model, [None, nan, -3.0, 15.0, 40.0])
        rows.append(
            {
                "prediction_id": prediction_id,
                "model_name": model,
                "flight_id": rng.choice([HOT_FLIGHT_ID, rng.choice(flight_ids), 10**7]),
                "scored_at": datetime(2024, 2, 1)
                + timedelta(microseconds=rng.randrange(-1, 2)),
                "arr_delay": rng.choice(delays),
                "margin": score and score * 1e12,
                "probability": rng.choice([[0.5, score]] * 9 + [None, [], [1.0]]),
                "prediction": score
                and rng.choice([0.0, 0.0, 1.0, 1.0, None, nan, 2.0]),
            }
        )
    return rows


def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_csv_files(rng: Random) -> dict[str, list[str]]:
    def make_lines(
        columns: list[str], num_rows: int, quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        records = [
            {"remarks": 'a, "b", ' * 50, **_make_record(rng)} for _ in range(num_rows)
        ]
        rows = [
            columns,
            *[[record.get(name.lower()) for name in columns] for record in records],
        ]
        return [format_csv_line(row, quoting).replace("nan", "NaN") for row in rows]

    standard_columns = [name.upper() for name in RECORD_COLUMNS]
    header = "FL_DATE,CRS_DEP_TIME,DISTANCE,AIRLINE"
    return {
        "large.csv": make_lines(standard_columns, 1200),
        "quoted.csv": make_lines(
            [*reversed(RECORD_COLUMNS), "Remarks", "Unused"], 60, csv.QUOTE_ALL
        ),
        "repeated names.csv": ["Origin,ORIGIN, dest,x,X,", "AAA,BBB,CCC,1,3000000000,"],
        "header only.csv": [header],
        "corrupted.csv": [
            header,
            "2024-02-29,0905,NaN,Alder Air",
            "",
            header,
            header.lower(),
            ",,,",
            '"","","",""',
            "2023-02-30,905,100,Alder Air",
            "2023-2-3,905,100,Alder Air",
            "2023-02-03,12:30,100,Alder Air",
            "2023-02-03,905.0,100,Alder Air",
            "2023-02-03, 905,100,Alder Air",
            "2023-02-03,2147483648,100,Alder Air",
            "2023-02-03,905,n/a,Alder Air",
            "2023-02-03,905,100d,Alder Air",
            "2023-02-03,905,1e999,Alder Air",
            '2023-02-03,905,100,"A"x"B"',
            '2023-02-03,905,100,Alder "A,B" Air',
            '2023-02-03,905,"1,000",Alder Air',
            '2023-02-03,905,100,"Alder',
            "2023-02-03,905,100",
            "2023-02-03,905,100,Alder Air,",
        ],
    }


def _make_csv_lines(rng: Random) -> list[dict]:
    numbered_lines = [
        (name, line_no, text)
        for name, lines in _make_csv_files(rng).items()
        for line_no, text in enumerate(lines, start=1)
    ]
    numbered_lines += [("no header.csv", 2, "2023-02-03,905"), ("no header.csv", 3, "")]
    rng.shuffle(numbered_lines)
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(numbered_lines)
    ]


def make_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all five input tables."""
    rng = Random(1)
    flight_ids = [HOT_FLIGHT_ID, 2**63 - 1, -(2**63), *range(-500, 3500)]
    upcoming_flights = [{"schedule_id": i, **_make_record(rng)} for i in range(600)]
    for row in upcoming_flights[:40]:
        row[rng.choice(["airline", "origin", "dest"])] = "New"
    return {
        "flights": [
            {"flight_id": flight_id, **_make_record(rng)} for flight_id in flight_ids
        ],
        "flight_csv_lines": _make_csv_lines(rng),
        "flight_updates": _make_updates(rng, flight_ids),
        "upcoming_flights": upcoming_flights,
        "model_predictions": _make_predictions(rng, flight_ids),
    }
