"""Test data helpers. All vessels, positions and corrupted lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.gear import GEARS
from wakeline.sources.inputs import FIXES_SCHEMA, SCHEMAS

TRAWL, SEINE, GILLNET = GEARS
NAN, INF = math.nan, math.inf

# A moving vessel (heading wraparound, two-day span), a moored vessel (duplicate timestamp), and a single-fix vessel.
THREE_VESSELS = [
    (1, 1, 30.0, 120.0, 1.0, 0.0, "1110 10:00:00", TRAWL),
    (1, 2, 30.0, 120.5, 2.0, 350.0, "1110 10:10:00", TRAWL),
    (1, 3, 33.0, 124.5, 4.0, 10.0, "1110 11:00:00", TRAWL),
    (1, 4, 33.0, 124.5, 9.0, 10.0, "1112 11:00:00", TRAWL),
    (2, 1, 25.0, 119.0, 0.0, 0.0, "1110 08:00:00", SEINE),
    (2, 2, 25.0, 119.0, 0.0, 0.0, "1110 08:10:00", SEINE),
    (2, 3, 25.0, 119.0, 0.0, 90.0, "1110 08:10:00", SEINE),
    (3, 1, 22.0, 114.0, 3.0, 180.0, "1111 23:59:59", GILLNET),
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
# Open sea, the antimeridian, the north pole, and where the equator meets the prime meridian.
_BASE_POSITIONS = [(30.0, 122.0), (-12.0, 179.998), (89.996, 10.0), (0.001, -0.001)]
_INVALID_TIMES = [
    None,
    "",
    " 0308 10:00:00",
    "0308 10:00:00\n",
    "0229 10:00:00",
    "1131 00:00:00",
    "0308 24:00:00",
]
_INVALID_TIMES += [
    "0308 10:00:60",
    "0308 10:00",
    "03-8 10:00:00",
    "０308 10:00:00",
    "0000 00:00:00",
]
_INVALID_LABELS = [
    None,
    "",
    f"{TRAWL} ",
    "Trawl",
    'a,"b"\nc',
    "\u3000围网",
    "😀",
    "\uffee",
]


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = FIXES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ships = [-7, 0, *range(1, 34), 2**40, 2**62]
    train = [
        fix
        for ship in ships
        for fix in _generate_track(
            rng, ship, 600 if ship == 5 else rng.choice([1, 2, 30, 60])
        )
    ]
    train += [(99, seq, None, NAN, None, INF, None, TRAWL) for seq in range(4)]
    test = [
        fix
        for ship in (3, 5, 100, 101, 102, 103)
        for fix in _generate_track(rng, ship, 25)
    ]
    rng.shuffle(train)
    return {
        "train_fixes": train,
        "test_fixes": test,
        "track_files": _files(rng),
        "fix_feed": _generate_feed(rng),
        "label_reports": _generate_label_reports(rng),
    }


def _maybe_corrupt(rng: random.Random, value, *replacements):
    return rng.choice(replacements) if rng.random() < 0.05 else value


def _generate_readings(
    rng: random.Random, lat: float, lon: float, speed: float
) -> tuple:
    return (
        _maybe_corrupt(rng, round(lat, 4), None, NAN, -INF, 90.0, 91.0, 0.0, -0.0),
        _maybe_corrupt(
            rng,
            round((lon + 180) % 360 - 180, 4),
            None,
            NAN,
            INF,
            181.0,
            180.0,
            -180.0,
            0.0,
        ),
        _maybe_corrupt(rng, speed, None, NAN, INF, -1.0, 102.3, 50.0, 0.5, 1.0, 6.0),
        _maybe_corrupt(rng, float(rng.randrange(0, 360, 30)), None, NAN, 360.0, 511.0),
    )


def _generate_track(rng: random.Random, ship: int, n_fixes: int) -> list[tuple]:
    """Generate fixes around midnight that alternate between stationary and moving, with gaps in `seq`."""
    lat, lon = rng.choice(_BASE_POSITIONS)
    label = rng.choice(_INVALID_LABELS) if rng.random() < 0.25 else rng.choice(GEARS)
    seq = rng.choice([1, 1, -20, 16370, 2**50])
    max_seq_step = rng.choice([1, 1, 3, 9000, 10**9])
    timestamp, time_direction = rng.choice(
        [(datetime(1900, 3, 7, 22), 1), (datetime(1900, 3, 8, 3), -1)]
    )
    max_step_deg = rng.choice([0.001, 0.001, 0.04])
    is_stationary = rng.random() < 0.5
    fixes = []
    for _ in range(n_fixes):
        is_stationary ^= rng.random() < 0.12
        if not is_stationary:
            lat = min(lat + rng.uniform(-max_step_deg, max_step_deg), 89.9995)
            lon = lon + rng.uniform(-max_step_deg, max_step_deg)
        speed = rng.choice([0.0, 0.2]) if is_stationary else round(rng.uniform(1, 9), 1)
        time = _maybe_corrupt(rng, f"{timestamp:%m%d %H:%M:%S}", *_INVALID_TIMES)
        fields = (
            *_generate_readings(rng, lat, lon, speed),
            time,
            _maybe_corrupt(rng, label, None, SEINE),
        )
        fixes.append(
            (ship, seq, *(fixes[-1][2:] if fixes and rng.random() < 0.05 else fields))
        )
        seq += rng.randint(1, max_seq_step)
        timestamp += time_direction * timedelta(
            seconds=rng.choice([600] * 14 + [0, 1, 433, 3600, 3601])
        )
        timestamp += time_direction * timedelta(days=3 * (rng.random() < 0.01))
    return fixes


def _files(rng: random.Random) -> list[tuple]:
    valid_lines = [
        f"{ship},30.{n},122.5,{n}e-1,+.5,0308 10:0{n}:00,{TRAWL}"
        for ship in (7, 8)
        for n in range(3)
    ]
    valid_lines += [
        "007,NaN,,1e999,5.,,",
        '7,-0,1,2,3, padded ,"quoted"',
        "7,1,2,3,4,x,ends\u2028",
    ]
    invalid_lines = [
        "7,1,2,3",
        "7,1,2,3,4,t,l,extra",
        " 7,1,2,3,4,t,l",
        ",1,2,3,4,t,l",
        "٧,1,2,3,4,t,l",
        " ",
        "x" * 5000,
    ]
    invalid_lines += [
        f"{'9' * 19},1,2,3,4,t,l",
        "7,nan,2,3,4,t,l",
        "7,1,Infinity,3,4,t,l",
        "7,1,2,3d,4,t,l",
        "7,1,2,3,.,t,l",
    ]
    contents = [
        "",
        "header only",
        "\n\r\nheader after blank lines\n" + valid_lines[0],
        "h\n" + valid_lines[3],
        "h\n" + valid_lines[3],
    ]
    for newline in ("\n", "\r\n", "\r", "\n\n"):
        contents.append(
            newline.join(
                ["\ufeffship,lat,lon", *rng.sample(valid_lines + invalid_lines, 16)]
            )
            + rng.choice(["", newline])
        )
    names = [
        "empty.csv",
        "x.log",
        "7.csv",
        "8.csv",
        "8 (1).csv",
        "a+b%20.csv",
        "船.csv",
        "cr.csv",
        "gaps.csv",
    ]
    return [
        (
            f"{folder}/{name}",
            folder,
            datetime(2026, 3, 8, rng.choice([1, 2, 2])),
            content,
        )
        for folder in ("train", "test")
        for name, content in zip(names, contents)
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    """Generate reports spanning the North American spring DST transition, sorted by `received_at`."""
    reports = []
    for report_id in rng.sample(range(10_000), 400):
        ship = rng.choice([5, 5, 5, 1, 2, 3, 2**40, 500, 501])
        fix_at = datetime(2026, 3, 7, 20) + timedelta(
            minutes=rng.choice([10, 10, 60]) * rng.randrange(60)
        )
        fix_at += timedelta(seconds=rng.choice([0] * 6 + [0.25, 0.75, 1]))
        received_at = fix_at + timedelta(
            seconds=rng.choice([0, 5.5, 30, 30, 21600, 21601, -21600, -21601, 200_000])
        )
        lat, lon = rng.choice(_BASE_POSITIONS[:2])
        readings = _generate_readings(
            rng, lat + rng.choice([0, 0.2]), lon, rng.choice([0.0, 3.0, 8.5])
        )
        fix_at = _maybe_corrupt(rng, fix_at, None, fix_at.replace(year=1969))
        reports += [(report_id, ship, *readings, fix_at, received_at)] * rng.choice(
            [1] * 8 + [2, 3]
        )
    return sorted(reports, key=lambda report: report[-1])


def _generate_label_reports(rng: random.Random) -> list[tuple]:
    reports = []
    for label_id in rng.sample(range(1000), 120):
        label = rng.choice([*GEARS, *GEARS, None, "", "未知", f"{SEINE} "])
        source = rng.choice(["logbook", "Logbook", "unknown", None])
        reported_at = rng.choice(
            [None, *(datetime(2026, 1, day) for day in (1, 2, 2, 3))]
        )
        reports += [
            (label_id, rng.randrange(-8, 45), label, source, reported_at)
        ] * rng.choice([1, 1, 2])
    return reports
