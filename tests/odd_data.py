"""A small synthetic dataset of edge cases, many of them intentionally corrupt."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from stagelake.sources.datasets import TABLE_SCHEMAS
from tests.helpers import create_arrow_table, at

TIMES = [
    None,
    at("1969-12-31 23:59:59.5"),
    at("2018-01-31 23:59:59.999999"),
    at("2018-12-31 23:30:00"),
    at("2019-01-01 00:00:00"),
    at("2019-03-10 02:30:00"),
    at("2019-03-10 03:00:00"),
    at("2019-03-10 06:00:00"),
    at("2019-03-10 06:00:00.000001"),
    at("2019-11-03 01:30:00"),
]
NAMES = [
    None,
    "",
    "Pier 1",
    "pier 1",
    "Pier 1 ",
    'A, "B" \\ C',
    "Zürn",
    "Zürn",
    "\U0001f6b2",
    "～",
]

STATIONS = [
    (1, "Pier 1", 40.70, -74.00),
    (1, "Pier One", 40.71, -74.01),
    (2, 'A, "B" \\ C', 40.75, -73.98),
    (3, None, None, -73.90),
    (199, "Zürn", 0.0, 0.0),
    (200, "Pier 1", 40.80, -73.95),
    (None, "Nowhere", 40.0, -74.0),
    (None, "Nowhere", 40.0, -74.0),
]
PROGRAMS = [
    (1, "Harbor Housing Resident"),
    (1, None),
    (2, "50% Off"),
    (3, "back\\slash"),
    (4, None),
    (4, None),
    (5, "Harbor Housing Resident"),
    (6, ""),
    (7, "two\nlines \U0001f6b2"),
    (None, "Harbor Housing Youth"),
]
ENTITLEMENTS = [
    ("Publisher Account", "PUB", None),
    (None, "PUB", "%"),
    ("publisher account", "ACC1042", "Harbor Housing%"),
    ("Harbor", "ACC1042", "%Resident"),
    ("Harbor", "ACC1042", "%Resident"),
    (None, "007", "50%_Off"),
    ("Slash", "a/b=c [1]", "back\\%"),
    ("Blank", "", ""),
    ("Lines", "_hidden", "two_lines _"),
    ("Publisher Account", None, "%"),
    ("Nobody", None, "5%"),
]

TRIP_FILES = {
    "top.csv": [
        "5,2019-03-10 02:30:00,03/10/2019 02:31:00,1,2,10,Subscriber,1980,1,1",
        "",
    ],
    "2019/a b+c%41 [1].csv": [
        '"+7","2019-01-01T00:00:00.123456","","1","1","-0","Cus""tom,er","","0","5"',
        '8,,,2,1,11,a\\,b\\\\,,,2,extra,"more"',
        "9",
        ",,,,,,,,,",
        '""',
        '1,,,,,,in"side',
        "1,,,,,, padded ",
        "1,,,,,,end",
        "\\1\\2",
    ],
    "2019/deep/er/é.csv.gz": [
        "tripduration,starttime",
        "9223372036854775807,0001-01-01 00:00:00,9999-12-31 23:59:59.999999,,,,,,,",
        "9223372036854775808",
        "1.5",
        " 1",
        "١",
        "1,2019-02-29 00:00:00",
        "1,2019-01-01",
        "1,2019-01-01 24:00:00",
        "1,2019-01-01 00:00:60",
        "1,2019-01-01 00:00:00.1234567",
        "1,2019-01-01 00:00:00Z",
        "1,13/01/2019 00:00:00",
        "1,1/1/2019 00:00:00",
        "1,,,,,,,,,1\r",
        "end",
        " ",
        "60,2019-01-01 00:10:00,,1,2",
    ],
    "2019_resent/x.csv": ["9", "60,01/01/2019 00:10:00,,1,2,,,,,"],
    "2018/malformed.csv": [
        '1,"open',
        '1,"closed"text',
        "x,1\\",
        '1,,,,,,,,,,"late',
        '"a""',
        '"end',
    ],
    "2017/nothing.csv": ["", ""],
}
FLAT_TRIP_FILES = {
    "2019/flat.csv": [
        '1,2019-03-10 07:10:00,,1,"Pier \\ 1",4.07e1,-74,2,Pier\\, \\"2\\",+40.75,-7398E-2,5,,Customer',
        "2,2019-11-03 05:00:00,,,,.5",
        "2,,,,,1.",
        "2,,,,,NaN",
        "2,,,,,1d",
        "3,2019-11-03 06:59:59",
    ],
    "only bad.csv.gz": ["tripduration"],
}
MALFORMED_JSON = [
    '{"city":{"id":5128638},"time":1} x',
    '{"k":"qp-batch-summary"}{"k":1}',
    '{"k":1},{"k":2}',
    '{"k":1}]',
    '{"city":{"id":5128638,"id":5128638}}',
    '[{"k":"a"},{"k":"b","k":"b"}]',
    '{"pid":013276}',
    '{"k":"qp-batch-sum',
    " ",
]
NON_OBJECT_JSON = ["null", "7", '"text"', "[]", " [ [1], null, 2 ] "]


def make_observation_json(
    time, city=5128638, name="New York", temp=280.0, weather=("Snow",)
) -> str:
    conditions = (
        [{"main": main} for main in weather] if isinstance(weather, tuple) else weather
    )
    return json.dumps(
        {
            "time": time,
            "city": {"id": city, "name": name, "coord": {"lat": "4.07e1", "lon": True}},
            "main": {"temp": temp, "temp_min": 270, "temp_max": " 290"},
            "clouds": {"all": -72.75},
            "wind": {"speed": "NaN" if temp is None else 3.5, "deg": None},
            "weather": conditions,
        }
    )


WEATHER_FILES = {
    "2019/03/obs.json": [
        make_observation_json(1552201200),
        make_observation_json(
            "2019-03-10T07:00:00", temp="273.05", weather=("Rain", "Rain", None)
        ),
        make_observation_json(1552201200.0, city="5128638", temp=None, weather=()),
        make_observation_json("2019-11-03 05:30:00", city=5128638.9, temp=278.15),
        make_observation_json(1572762600, temp=278.15, weather='[{"main":"Snow"}]'),
        make_observation_json(
            1572762600, city=7, name="Miami", weather=[1, None, {"main": 5}]
        ),
        *MALFORMED_JSON,
    ],
    "2019/11/obs 2.json.gz": [
        make_observation_json(1572762600, city=7, name="Miami", temp=300),
        make_observation_json(1546318799, city=8, name="Seattle"),
        make_observation_json(1546318800, city=8, name="Seattle"),
        make_observation_json(1546333200, city=8, name="Seattle"),
        make_observation_json("2018-01-31 23:59:59.999999"),
        '{"time":1.5173568e9,"city":{"id":5.128638e6,"name":"New\\u0020York"},'
        '"weather":[{"main":"\\u0053now"}]}',
        '{"time":-1,"city":{"id":"\\u00351286\\u00338"}}',
        "",
        *NON_OBJECT_JSON,
    ],
    "2019_late/obs.json": [
        *(
            make_observation_json(invalid_time)
            for invalid_time in ("1552201200", 1552201200.5, 1e12, True, None, "2019")
        ),
        make_observation_json(1552201200, city="5128638.0"),
        make_observation_json(1552201200, city=True),
    ],
}


def record(
    ts, jobs, user="ana", sess="s1", kind="qp-batch-summary", **overrides
) -> str:
    header = {
        "ts": ts,
        "pid": 13276,
        "user": user,
        "sess": sess,
        "site": "main",
        "k": kind,
    }
    return json.dumps(
        {**header, "v": {"elapsed": "0.5", "job-count": 2.9, "jobs": jobs}, **overrides}
    )


def job(query_id, *cache_results, elapsed=1.5, **overrides) -> dict:
    queries = [
        {"cache-hit": r, "protocol-id": "7", "query-compiled": f"q {r}"}
        for r in cache_results
    ]
    return {
        "query-id": query_id,
        "elapsed": elapsed,
        "owner-dashboard": "D",
        "queries": queries,
        **overrides,
    }


RECORDS = [
    record(
        "2019-09-01T00:00:00.9",
        [job(1, "hit", "miss"), job(2), job(2, "miss"), job("1", True)],
    ),
    record(
        "2019-09-01 00:00:01.1",
        [job(None, "miss"), 5, None, job("x", None, elapsed="slow")],
    ),
    record(1567297801, [job(3, "miss", "},{", note=[{}, {}])], sess="s2", pid="13276"),
    record("2019-09-01 01:00:01", json.dumps([job(4, "hit")]), sess="s2"),
    record(
        "2019-09-01 01:30:01.000001", [job(5, queries=json.dumps([{}, 1]))], sess="s3"
    ),
    record(
        "2019-09-01 00:00:01.1",
        [job(5, queries="[1] x"), job(6, queries=[1, None])],
        sess="s4",
    ),
    record(
        "2019-03-10 02:30:00",
        [job(1, "miss")],
        user=None,
        sess=None,
        site=None,
        pid=1.5,
    ),
    record(
        "clock unset", [job(1, "hit")], user="-", sess="-", pid=None, tid=12, sev=["a"]
    ),
    record("2019-09-02 00:00:00", {"not": "a list"}, user="Ana", site=None),
    record("2019-09-01 00:10:00", [job(1, "miss")], kind="QP-BATCH-SUMMARY"),
    record("2019-09-03 00:00:00", [job(1, "miss")]).replace(
        "qp-batch", "qp\\u002dbatch"
    ),
]
LOG_FILES = {
    "n/a.json": [*RECORDS[:4], "", f"[{RECORDS[4]},{RECORDS[0]}]", *NON_OBJECT_JSON],
    "n/B b.json.gz": RECORDS[4:],
    "n/\U0001f6b2.txt": RECORDS[:2],
    "n/～.txt": RECORDS[2:3],
    "spoilt.json": [RECORDS[0], "", *MALFORMED_JSON],
    "hollow.json": ["[]"],
}
STATEMENTS = [
    "delete from t",
    "update t\nset a = 1",
    " delete",
    "DELETE",
    "insert into t",
    "",
    "-- update",
]


def _pack_files(files: Mapping[str, list[str]]) -> list[tuple]:
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rows[::-1]


def _build_tables() -> dict[str, list]:
    choice = random.Random(7).choice
    station_ids = [None, 1, 1, 2, 3, 199, 200, 999]
    coordinates = [None, 0.0, 40.7, 40.8, -74.0]

    def generate_trip() -> dict:
        return {
            "tripduration": choice([None, -5, 0, 60, 61, 900, 10**7]),
            "starttime": choice(TIMES),
            "stoptime": choice(TIMES),
            "bikeid": choice([None, -1, 0, 63, 64, 2**62]),
            "usertype": choice([None, "", "Customer", "Subscriber", "two\r\nlines"]),
            "birth_year": choice([None, 1888, 1990]),
            "gender": choice([None, 0, 1, 2, 9]),
            "program_id": choice([None, 1, 2, 3, 4, 5, 6, 7, 99]),
            "membership_type": choice(PROGRAMS)[1],
            **{
                f"{prefix}_station_id": choice(station_ids)
                for prefix in ("start", "end")
            },
            **{f"{prefix}_station_name": choice(NAMES) for prefix in ("start", "end")},
            **{
                f"{prefix}_station_latitude": choice(coordinates)
                for prefix in ("start", "end")
            },
            **{
                f"{prefix}_station_longitude": choice(coordinates)
                for prefix in ("start", "end")
            },
        }

    trips = [generate_trip() for _ in range(150)] + [{}, {}]
    log_texts = [
        *RECORDS,
        *MALFORMED_JSON,
        *NON_OBJECT_JSON,
        "",
        json.dumps(json.loads(RECORDS[2]), indent=1),
    ]
    return {
        "trips": trips + trips[:40],
        "trips_added": trips[30:60] + [generate_trip() for _ in range(20)],
        "trips_flat": trips + trips[:10],
        "stations": STATIONS,
        "programs": PROGRAMS,
        "entitlements": ENTITLEMENTS,
        "stage_trips": _pack_files(TRIP_FILES),
        "stage_trips_flat": _pack_files(FLAT_TRIP_FILES),
        "stage_weather": _pack_files(WEATHER_FILES),
        "stage_logs": _pack_files(LOG_FILES),
        "log_records": [
            (3 * n - 4, text, TIMES[5 + n % 4]) for n, text in enumerate(log_texts)
        ],
        "query_history": [
            (
                f"{choice('qQ')}{n}",
                choice(STATEMENTS),
                choice(TIMES[1:]),
                choice("aaaaaAb"),
                choice(NAMES[1:]),
            )
            for n in range(220)
        ],
    }


def write_edge_case_data(output_dir: Path, empty_tables: tuple[str, ...] = ()) -> str:
    """Write all input tables to ``output_dir`` as Parquet; those in ``empty_tables`` have no rows."""
    for name, rows in _build_tables().items():
        table = create_arrow_table(
            TABLE_SCHEMAS[name], [] if name in empty_tables else rows
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
