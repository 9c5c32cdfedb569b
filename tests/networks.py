"""Transit network test data. All names, IDs and data quality issues are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from timepoint.functions.measures import REASON_CODES
from timepoint.sources import schemas
from timepoint.sources.network import NETWORK_TABLES

SCHEMAS = {
    **NETWORK_TABLES,
    **schemas.PASSENGERS,
    "delay_updates": schemas.MESSAGES,
    "feed_archives": schemas.ARCHIVES,
    "delay_files": schemas.DELAY_FILES,
}

DAY_ONE = date(2025, 11, 1)

# Small enough to verify by hand. Route r4 has no events and r5 no trips; stop C has no events and D no arrivals.
SMALL_NETWORK = {
    "routes": [
        ("r1", "10", "Harbour Line", 700),
        ("r2", "10", None, 900),
        ("r3", None, "Night Ring", 700),
        ("r4", "007", None, 109),
        ("r5", "X5", "Unused", 700),
    ],
    "trips": [
        ("t1", "r1"),
        ("t2", "r1"),
        ("t3", "r1"),
        ("t4", "r2"),
        ("t5", "r2"),
        ("t6", "r3"),
        ("t7", "r4"),
    ],
    "stops": [
        ("A", 'Market, "North" side', None, 52.5, 13.4),
        ("B", "Südtor", None, 52.4, 13.3),
        ("C", "Depot", None, 52.3, 13.2),
        ("D", "Closed", None, 52.2, 13.1),
    ],
    "stop_times": [
        ("t1", "08:00:00", None, "A"),
        ("t1", "08:05:00", None, "B"),
        ("t2", "08:10:00", None, "A"),
        ("t2", "08:17:30", None, "B"),
        ("t3", "08:10:00", None, "A"),
        ("t3", "9:00:00", None, "B"),
        ("t4", "23:50:00", None, "A"),
        ("t5", "25:10:00", None, "A"),
        ("t6", "00:01:00", None, "B"),
        ("t7", "12:00:00", None, "C"),
    ],
    "delays": [
        (DAY_ONE, "t1", "A", "r1", "08:00:00", "08:06:00", 6, "congestion"),
        (DAY_ONE, "t1", "B", "r1", "08:05:00", None, None, None),
        (DAY_ONE, "t2", "A", "r1", "08:10:00", "08:15:00", 5, "vehicle_late"),
        (DAY_ONE, "t2", "B", "r1", "08:17:30", "08:15:30", -2, "early_departure"),
        (DAY_ONE, "t4", "A", "r2", "23:50:00", "24:10:00", 20, "signal_failure"),
        (DAY_ONE, "t5", "A", "r2", "25:10:00", "25:10:00", 0, "on_time"),
        (DAY_ONE, "t6", "B", "r3", "00:01:00", "00:00:00", -3, "early_departure"),
        (DAY_ONE, "t9", "A", "r2", "08:30:00", "08:31:00", 1, "connection_wait"),
    ],
}

EDGE_CASE_NAMES = [
    None,
    "",
    "NA",
    " padded ",
    "007",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "Süd",
    "駅",
    "𝔘",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "07:45",
    "n/a",
    "21::00",
    "8:0:0\n",
    "1000:0:0",
    "+8:00:00",
    "٠٨:0:0",
    "999:999:999",
    " 8:5:0 ",
]


def write_table(path, name, rows):
    """Write rows to a single Parquet file, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(SCHEMAS[name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_network(folder, **tables):
    for name, rows in tables.items():
        write_table(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def format_time(seconds):
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def generate_dirty_tables(seed=7):
    """Generate a small, dense network with many ties, duplicates, nulls and broken foreign keys."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *bad_values, rate=0.06):
        return rng.choice([None, *bad_values]) if rng.random() < rate else value

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 12)
        return rng.sample(rows, len(rows))

    def date_at(offset):
        return DAY_ONE + timedelta(offset)

    route_ids = [
        "1",
        "001",
        "R",
        "r",
        "r ",
        "𝔯",
        "ｒ",
        *(f"route{n}" for n in range(12)),
    ]
    stop_ids = ["S", "s", "NA", "𝔰", "ｓ", *(f"stop{n}" for n in range(20))]
    services = [f"service{n}" for n in range(5)]
    routes = [
        (
            r,
            rng.choice(EDGE_CASE_NAMES),
            rng.choice(EDGE_CASE_NAMES),
            rng.choice([None, 3, 109, 700]),
        )
        for r in route_ids
    ]
    stops = [
        (
            stop_id,
            rng.choice(EDGE_CASE_NAMES),
            None,
            maybe_corrupt(rng.uniform(-0.012, 0.012), 0.0, 91.0, rate=0.15),
            maybe_corrupt(rng.uniform(-0.012, 0.012), 0.0, -181.0, rate=0.15),
            None,
            maybe_corrupt(None, "nowhere", stop_id, *stop_ids[:3], rate=0.5),
        )
        for stop_id in [*stop_ids, "unserved"]
    ]
    calendar = [
        (
            maybe_corrupt(service),
            *(rng.choice([1, 1, 1, 0, None]) for _ in range(7)),
            maybe_corrupt(date_at(rng.randrange(-3, 3)), date_at(40)),
            maybe_corrupt(date_at(rng.randrange(10, 20))),
        )
        for service in services[:4] * 2
    ]
    calendar_dates = [
        (
            maybe_corrupt(rng.choice(services)),
            maybe_corrupt(date_at(rng.randrange(3, 16))),
            rng.choice([1, 1, 2, 3, None]),
        )
        for _ in range(40)
    ]

    trips, stop_times, delays, rides = [], [], [], []
    stops_by_route = {
        route_id: rng.choices(stop_ids[: rng.choice([6, 25])], k=6)
        for route_id in route_ids[:-1]
    }
    for trip_no in range(150):
        trip_id, route_id = f"{trip_no:03}", rng.choice([*stops_by_route, *["1"] * 8])
        trips.append(
            (
                trip_id,
                maybe_corrupt(route_id, "lost"),
                maybe_corrupt(rng.choice(services), "lost"),
                None,
                rng.choice([0, 0, 1, None]),
                maybe_corrupt(f"block{trip_no % 9}"),
            )
        )
        arrival_sec, visits = (
            rng.choice([0, 8, 8, 8, 23]) * 3600 + rng.randrange(90) * 60,
            [],
        )
        for position, stop_id in enumerate(
            stops_by_route[route_id][: rng.choice([0, 1, 4, 6, 6, 6])]
        ):
            arrival_sec = max(
                0, arrival_sec + rng.choice([0, 60, 120, 150, 900, 2000, -300])
            )
            visits.append((stop_id, arrival_sec))
            times = (
                maybe_corrupt(format_time(arrival_sec + dwell), *EDGE_CASE_TIMES)
                for dwell in (0, rng.choice([0, 60]))
            )
            sequence = maybe_corrupt(position * 3000, 3000, -1)
            stop_times.append(
                (
                    maybe_corrupt(trip_id, "lost"),
                    *times,
                    maybe_corrupt(stop_id, "lost"),
                    sequence,
                )
            )
        rides += [
            (trip_id, a, format_time(a_sec), b, format_time(b_sec))
            for (a, a_sec), (b, b_sec) in combinations(visits, 2)
        ]
        for offset in rng.sample(range(16), 6):
            for stop_id, arrival_sec in visits:
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    delay = rng.choice([-3, -1, 0, 0, 1, 2, 5, 6, 9, 45])
                    delays.append(
                        (
                            maybe_corrupt(date_at(offset)),
                            maybe_corrupt(trip_id, "lost", ""),
                            maybe_corrupt(stop_id, "lost", ""),
                            maybe_corrupt(route_id, "lost", "", "R"),
                            maybe_corrupt(format_time(arrival_sec), *EDGE_CASE_TIMES),
                            maybe_corrupt(
                                format_time(max(0, arrival_sec + 60 * delay)),
                                *EDGE_CASE_TIMES,
                            ),
                            maybe_corrupt(delay, 600),
                            maybe_corrupt(
                                rng.choice(REASON_CODES),
                                " CONGESTION ",
                                " ",
                                "İ",
                                *EDGE_CASE_NAMES,
                                rate=0.2,
                            ),
                        )
                    )
    delays += [(date_at(2), "lost", "silent", "silent", "08:00:00", None, None, None)]
    delays += [
        (
            date_at(2),
            "001",
            "S",
            "extreme",
            format_time(n),
            format_time(n),
            d,
            "on_time",
        )
        for n, d in enumerate([2**31 - 1, -(2**31)])
    ]

    messages = []
    start = datetime(2025, 11, 1, tzinfo=UTC)
    update_targets = [*delays[:300], (date_at(30), "new", "S", "R", "09:00:00", None)]
    for update_id, event in enumerate(rng.choices(update_targets, k=500)):
        issued_at = start + timedelta(
            hours=rng.randrange(6) * 37, microseconds=rng.choice([0, 1])
        )
        change_type = maybe_corrupt(
            rng.choice(["upsert", "upsert", "delete"]), "UPSERT", "ping"
        )
        route_id, delay = rng.choice([event[3], "moved"]), maybe_corrupt(
            rng.randrange(-2, 12)
        )
        messages.append(
            (
                update_id,
                issued_at,
                change_type,
                *event[:3],
                route_id,
                *event[4:6],
                delay,
                None,
            )
        )

    def generate_legs():
        sampled_rides = sorted(
            rng.choices(rides, k=rng.choice([1, 2, 2, 3, 4])), key=lambda ride: ride[2]
        )
        return [
            maybe_corrupt(
                tuple(maybe_corrupt(field, "lost", rate=0.005) for field in ride),
                rate=0.01,
            )
            for ride in sampled_rides
        ]

    return {
        "routes": routes,
        "trips": trips,
        "stops": stops,
        "stop_times": add_duplicates(stop_times),
        "calendar": add_duplicates(calendar),
        "calendar_dates": add_duplicates(calendar_dates),
        "delays": add_duplicates(delays),
        "delay_updates": add_duplicates(messages),
        "ridership": [
            (
                journey_id,
                maybe_corrupt(date_at(rng.randrange(16))),
                maybe_corrupt(rng.randint(1, 5), 0, -1),
                maybe_corrupt(generate_legs(), []),
            )
            for journey_id in range(2500)
        ],
        "transfers": add_duplicates(
            [
                (
                    *map(maybe_corrupt, rng.choices(stop_ids, k=2)),
                    rng.choice([None, -60, 0, 60, 300]),
                )
                for _ in range(500)
            ]
        ),
    }
