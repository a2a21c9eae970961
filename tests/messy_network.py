"""Generate a small random transit network with a high rate of edge cases and data quality issues.

All data is synthetic, including the corrupted files and malformed JSON.
"""

import csv
import datetime
import io
import random

from tests.builders import epoch, paris_to_utc

# IDs that are easily sorted incorrectly or confused with each other, with null, or with CSV syntax.
EDGE_CASE_IDS = [
    *("09", "9", " 9", "", "null", "Unknown", "a,b", 'q"x'),
    *(
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH TILDE}",
        "\N{BUS}",
    ),
]

# Covers both DST transitions and a regular week.
DATES = [
    "2025-03-29",
    "2025-10-20",
    "2025-10-21",
    "2025-10-22",
    "2025-10-23",
    "2025-10-25",
    "2025-10-28",
]

JSON_TEXTS = [
    '{"a": 1, "b": 2.5, "c": -3e2}',
    '{"a": 1, "a": 5, "A": 7}',
    '{"a": 1, "a": "2"}',
    '{"a": 1, "\\u0061": 4}',
    '{"a": "12", "b": true, "c": null, "d": [1], "e": {"f": 1, "f": 2}}',
    ' \n{ "q\\"x" :\t4 , "" : 0.5 } ',
    '{"big": 123456789012345678901234567890}',
    "{}",
    "[1, 2]",
    '[{"a": 1}]',
    '{"a": 1} trailing',
    '{"a": 1}, {"end": ""}',
    '{"a": 1}]',
    '{"a": 1',
    '{"a": 01}',
    "{'a': 1}",
    "12",
    "null",
    "",
    None,
]


class _FuzzRandom(random.Random):
    def often(self, value, alternative=None, rate: float = 0.06):
        """Return `alternative` with probability `rate`, otherwise `value`."""
        return alternative if self.random() < rate else value

    def skewed(self, values: list):
        """Return the first value with probability 1/3, otherwise sample uniformly from all values."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def _generate_stops(rng: _FuzzRandom) -> list[dict]:
    stop_ids = ["4271", *EDGE_CASE_IDS, *(f"S{i}" for i in range(25))]
    stops = [
        {
            "stop_id": stop_id,
            "stop_name": rng.choice([' Gare, "Nord" ', "Place", "", None]),
            "stop_lat": rng.often(46 + rng.randrange(12) / 700),
            "stop_lon": rng.often(2 + rng.random() / 50),
            "location_type": rng.often(
                rng.choice([0, 0, 1]), rng.choice([None, 2, 4]), 0.1
            ),
            "parent_station": rng.often(None, rng.choice([*stop_ids, "nowhere"]), 0.4),
        }
        for stop_id in stop_ids
    ]
    stops[0]["location_type"] = 0
    edge_coords = [(10, 179.9995), (10, -179.9995), (89.9995, 0), (89.9995, 180)]
    edge_coords += [(0, 0), (0, 0.001), (95, 2), (5, 5), (5, 5)]
    stops += [
        {"stop_id": f"far{n}", "stop_lat": lat, "stop_lon": lon}
        for n, (lat, lon) in enumerate(edge_coords)
    ]
    cyclic_links = [
        ("self", "self"),
        ("ring1", "ring2"),
        ("ring2", "ring1"),
        ("tail", "ring1"),
    ]
    return stops + [
        {"stop_id": child, "parent_station": parent, "location_type": 0}
        for child, parent in cyclic_links
    ]


def _generate_clock_time(rng: _FuzzRandom, seconds: int) -> str | None:
    hours = rng.choice(["{}", "{:02}"]).format(seconds // 3600)
    text = f"{hours}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    return rng.often(
        text,
        rng.choice(
            [None, "", "8h15", "12:61:00", f" {text}", f"{text}\n", "100:00:00"]
        ),
        0.08,
    )


def _generate_stop_times(
    rng: _FuzzRandom, trip_ids: list[str], stop_ids: list[str]
) -> list[dict]:
    stop_times = []
    for trip_index, trip_id in enumerate(trip_ids):
        seconds = (26 if trip_index % 3 == 2 else 7) * 3600 + rng.randrange(12) * 300
        sequence = rng.choice([-2, 0, 1, 10])
        for _ in range(rng.randint(1, 9)):
            is_timed = rng.random() > 0.1
            stop_times.append(
                {
                    "trip_id": trip_id,
                    "stop_sequence": sequence,
                    "stop_id": rng.often(
                        rng.skewed(stop_ids), rng.choice([None, "nowhere"])
                    ),
                    "arrival_time": (
                        _generate_clock_time(rng, seconds) if is_timed else None
                    ),
                    "departure_time": (
                        _generate_clock_time(rng, seconds + rng.choice([0, 30]))
                        if is_timed
                        else ""
                    ),
                    "seconds": seconds,
                }
            )
            sequence += rng.randint(1, 3)
            seconds += rng.often(rng.randrange(5) * 120, -500)
    isolated = [("island", 1, "far0"), ("island", 2, "far1"), ("shuttle", 1, "far2")]
    return stop_times + [
        {"trip_id": trip, "stop_sequence": n, "stop_id": stop, "seconds": 0}
        for trip, n, stop in isolated
    ]


def _generate_runs(rng: _FuzzRandom) -> list[tuple[str, datetime.datetime, int]]:
    """Return (service date, run timestamp, header timestamp) tuples. A stale header may span two service days."""
    runs = []
    for date in DATES:
        morning = paris_to_utc(f"{date} 07:00")
        night = paris_to_utc(
            f"{datetime.date.fromisoformat(date) + datetime.timedelta(days=1)} 04:00"
        )
        for start, intervals in ((morning, range(5)), (night, range(-3, 1))):
            for interval in intervals:
                run_ts = start + datetime.timedelta(minutes=15 * interval)
                is_stale = interval > intervals[0] and rng.random() < (
                    0.6 if run_ts == night else 0.1
                )
                header_ts = (
                    runs[-1][2]
                    if is_stale
                    else int(run_ts.timestamp()) + rng.choice([-18, 0, 17, 18, 54])
                )
                runs.append((date, run_ts, header_ts))
    return [run for run in runs[:-4] if rng.random() > 0.08]


def _generate_feeds(
    rng: _FuzzRandom, trips: list[dict], stop_times: list[dict]
) -> tuple[list[dict], list[dict]]:
    vehicle_feed, update_feed = [], []

    def make_envelope(feed: list, run_ts: datetime.datetime, header_ts: int) -> dict:
        lag = rng.often(
            60, rng.choice([-0.5, 900, 900.5, 901, 3600, 3601, 170_000]), 0.2
        )
        return {
            "record_id": len(feed) + 1,
            "run_ts": run_ts,
            "received_at": run_ts + datetime.timedelta(seconds=lag),
            "agency_id": rng.choice(["OP1", "OP2", "", None]),
            "header_timestamp": rng.often(
                header_ts, rng.choice([None, header_ts - 1]), 0.04
            ),
            "entity_id": str(rng.randrange(40)),
        }

    def pick_trip() -> tuple[dict | None, list[dict]]:
        trip = rng.skewed(trips)
        route_id = rng.often(trip["route_id"], rng.choice([None, "ghost", "09"]))
        descriptor = {
            "trip_id": rng.often(trip["trip_id"], rng.choice([None, "ghost"])),
            "route_id": route_id,
        }
        return rng.often(descriptor, rate=0.02), [
            row for row in stop_times if row["trip_id"] == trip["trip_id"]
        ]

    def make_stop_update(stop_time: dict, midnight: int, delay: int) -> dict | None:
        arrival_ts = (
            midnight + stop_time["seconds"] + delay + rng.choice([0, 0, 1, -70, 200])
        )
        stop_update = {
            "stop_sequence": rng.often(stop_time["stop_sequence"], rate=0.02),
            "stop_id": rng.often(stop_time["stop_id"], "4271"),
            "arrival": rng.often({"time": rng.often(arrival_ts)}),
            "departure": rng.often({"time": arrival_ts + rng.choice([0, 20, 45])}),
        }
        return rng.often(stop_update, rate=0.02)

    for date, run_ts, header_ts in _generate_runs(rng):
        for _ in range(rng.often(16, 0)):
            trip, trip_stops = pick_trip()
            valid_coords = 46 + rng.random() / 60, 2 + rng.random() / 50
            coords = rng.often(valid_coords, rng.choice([(0, 0), (91, 2), (None, 2)]))
            report = {
                "trip": trip,
                "position": rng.often(
                    {"latitude": coords[0], "longitude": coords[1]}, rate=0.02
                ),
                "timestamp": rng.often(
                    header_ts - rng.choice([0, 20, 45, 70, 899, 900, 960, 7200, -300]),
                    rate=0.02,
                ),
                "stop_id": rng.often(
                    rng.choice(trip_stops)["stop_id"], rng.choice([None, "S0"]), 0.1
                ),
                "vehicle": rng.often(
                    {"id": rng.skewed([*EDGE_CASE_IDS, "two\nlines", None])}, rate=0.02
                ),
            }
            vehicle_feed.append(
                {
                    **make_envelope(vehicle_feed, run_ts, header_ts),
                    "vehicle": rng.often(report, rate=0.02),
                }
            )
        for _ in range(rng.often(24, 0)):
            trip, trip_stops = pick_trip()
            delay = rng.choice([-60, 0, 120, 300]) + (1500 if date == DATES[3] else 0)
            updates = [
                make_stop_update(row, epoch(date), delay)
                for row in trip_stops + rng.often([], trip_stops[:1], 0.2)
            ]
            body = {
                "trip": trip,
                "stop_time_update": rng.often(
                    updates[rng.randrange(3) :], rng.choice([None, []])
                ),
            }
            update_feed.append(
                {
                    **make_envelope(update_feed, run_ts, header_ts + 3),
                    "trip_update": rng.often(body, rate=0.02),
                }
            )
    return rng.with_repeats(vehicle_feed), rng.with_repeats(update_feed)


def _generate_csv_text(rng: _FuzzRandom, rows: list[dict]) -> str:
    columns = [name for name in rows[0] if rng.random() > 0.03]
    rng.shuffle(columns)
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator=line_ending,
    )
    writer.writerow(columns)
    for row in rng.often(rows, rng.choice([[], rows + rows[:1], rows[1:]]), 0.4):
        fields = [
            rng.often(row.get(name), rng.choice(["n/a", "1.5", "NaN", "9" * 12]), 0.01)
            for name in columns
        ]
        writer.writerow(
            rng.often(fields, rng.choice([fields[1:], [*fields, "extra"], []]), 0.04)
        )
        buffer.write(
            rng.often("", f'"never closed{"," * (len(columns) - 1)}{line_ending}', 0.03)
        )
    byte_order_mark = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
    return byte_order_mark + rng.often(
        buffer.getvalue(), buffer.getvalue().rstrip(), 0.3
    )


def _generate_schedule_files(rng: _FuzzRandom, tables: dict[str, list]) -> list[tuple]:
    files = []
    for dataset in range(3):
        for table in ("routes", "stops", "trips", "stop_times", "shapes"):
            # Adjacent datasets overlap, so some IDs and stop times appear in two of them.
            chunk_size = len(tables[table]) // 3
            rows = tables[table][dataset * chunk_size : (dataset + 1) * chunk_size + 2]
            text = _generate_csv_text(rng, rows)
            for day in (4, 5, 6, 8, 9):
                text = rng.often(text, _generate_csv_text(rng, rows), 0.6)
                date = datetime.date(2025, 11, day)
                file = (
                    len(files),
                    dataset,
                    date,
                    f"{table}.txt",
                    rng.often(text, "", 0.03),
                )
                files += rng.often([file], [], 0.15)
    return files


def _generate_calendars() -> dict[str, list]:
    date = datetime.date.fromisoformat
    return {
        "calendar": [
            ("daily", 1, 1, 1, 1, 1, 1, 1, date("2025-10-19"), date("2025-10-28")),
            ("week", 1, 1, 1, 1, 1, 0, 0, date("2025-10-21"), date("2025-10-23")),
            ("backwards", 1, 1, 1, 1, 1, 1, 1, date("2025-10-28"), date("2025-10-19")),
        ],
        "calendar_dates": [
            ("daily", date("2025-10-22"), 2),
            ("daily", date("2025-10-23"), 1),
            ("week", date("2025-10-25"), 2),
            ("extra", date("2025-10-21"), 1),
        ],
    }


def generate_messy_tables(seed: int = 1) -> dict[str, list]:
    """Return generated rows for each input table, keyed by table name."""
    rng = _FuzzRandom(seed)
    stops = _generate_stops(rng)
    trips = [
        {
            "trip_id": trip_id,
            "route_id": rng.skewed(EDGE_CASE_IDS[:8]),
            "service_id": rng.skewed(["daily", "week", "extra", "backwards", "ghost"]),
            "trip_headsign": rng.choice([" Gare ", None]),
            "direction_id": rng.choice([0, 1, None]),
            "shape_id": rng.choice(["line0", "line1", "line2", "line3", "ghost", None]),
        }
        for trip_id in [*EDGE_CASE_IDS, *(f"T{i}" for i in range(24))]
    ]
    stop_times = _generate_stop_times(
        rng,
        [trip["trip_id"] for trip in trips],
        [stop["stop_id"] for stop in stops[:38]],
    )
    vehicle_feed, update_feed = _generate_feeds(rng, trips, stop_times)
    tables = {
        "routes": [
            {
                "route_id": route_id,
                "agency_id": rng.choice(["OP1", "OP2", None]),
                "route_short_name": rng.choice(
                    [" 09 ", "", None, 'a,"b"', "two\r\nlines", "#1", "back\\slash"]
                ),
                "route_type": 3,
                "route_color": rng.choice(["00ff00", "001100", "", None]),
            }
            for route_id in EDGE_CASE_IDS[:7]
        ],
        "stops": stops,
        "trips": [
            *trips[:-2],
            {"trip_id": "no calls", "route_id": "lonely", "service_id": "week"},
        ],
        "stop_times": rng.with_repeats(stop_times),
        "shapes": [
            {
                "shape_id": f"line{shape_index}",
                "shape_pt_sequence": 2 * point_index,
                "shape_pt_lat": rng.often(46 + rng.randrange(4) / 200, 47.0),
                "shape_pt_lon": 2 + rng.randrange(3) / 100,
            }
            for shape_index in range(4)
            for point_index in range(1 + 4 * shape_index)
        ],
        **_generate_calendars(),
        "vehicle_feed": vehicle_feed,
        "update_feed": update_feed,
        "events": rng.with_repeats(list(enumerate(JSON_TEXTS))),
    }
    return {**tables, "schedule_files": _generate_schedule_files(rng, tables)}
