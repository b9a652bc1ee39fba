"""Synthetic input tables for the tests, concentrated around every boundary condition in the analyses."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from milepost.sources.tables import TABLE_SCHEMAS
from tests.support import create_arrow_table

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
SHARED_VID = 2**32 - 1
VIDS = [*range(1, 25), -7, 0, SHARED_VID, SHARED_VID, SHARED_VID, LONG_MAX, LONG_MIN]
BOUNDARIES_S = [-3600, 0, 1800, 3600, 7200, 10_800, 14_400, 82_800, 86_400, 90_000]
SPEEDS = [-3, 0, 4, 20, 39, 40, 41, 59, 60, 61, 61, 62, 80, 100, 255]
N_DELIVERIES = 3

# Deliberately malformed lines, plus unusual but valid ones.
EDGE_CASE_LINES = [
    "",
    "   ",
    ",,,,,,,",
    "time,vid,spd,xway,lane,dir,seg,pos",
    "1,2,3,0,4,0,50",
    "1,2,,0,4,0,50,6",
    "1,2, 3,0,4,0,50,6",
    "1,2,3.0,0,4,0,50,6",
    '1,2,"3",0,4,0,50,6',
    "1,2,\N{ARABIC-INDIC DIGIT THREE},0,4,0,50,6",
    "1,2,3,0,4,0,50,6\r",
    "1,2,3,0,4,0,50,6\n",
    "\N{ZERO WIDTH NO-BREAK SPACE}1,2,3,0,4,0,50,6",
    f"1,2,{INT_MAX + 1},0,4,x,50,6",
    f"1,{LONG_MAX + 1},3,0,4,0,50,6",
    f"1,2,3,0,4,0,50,{'9' * 400}",
    f"+1,{'0' * 400}2,+070,-0,04,0,050,6",
    '1,2,70,0,4,0,50,6,"weak, retry",\r',
    f"{LONG_MIN},3,{INT_MAX},{INT_MIN},4,0,50,6",
    f"{LONG_MIN + 1},3,{INT_MAX},{INT_MAX},4,0,50,6",
]


def _generate_erratic_vehicle(rng: random.Random) -> list[tuple]:
    """Generate reports for one erratic vehicle, starting at or shortly before a time boundary."""
    vid = rng.choice(VIDS)
    time_s = rng.choice(BOUNDARIES_S) - rng.choice([0, 1, 30, 90, 300, 301, 700])
    xway = rng.choice([0, 0, 1, -1])
    direction = rng.choice([0, 0, 0, 1, 2])
    seg = rng.randint(46, 52)
    lane, spd = 0, rng.choice(SPEEDS)
    reports = []
    for _ in range(rng.randint(1, 22)):
        reports.append(
            (
                time_s,
                vid,
                spd,
                xway,
                lane,
                direction,
                seg,
                seg * 5280 + rng.randrange(0, 5280, 300),
            )
        )
        time_s += rng.choice(
            [0, 1, 30, 30, 30, 30, 30, 30, 31, 60, 90, 91, 300, 301, 600, 601]
        )
        spd = rng.choice([spd, spd, rng.choice(SPEEDS)])
        xway = rng.choice([xway] * 12 + [0, 1])
        lane = rng.choice([0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 9])
        seg += rng.choice([0, 0, 0, 0, 1, 1, -1, 2, -3])
    return reports


def _generate_stopped_vehicle(rng: random.Random) -> list[tuple]:
    """Generate irregularly spaced reports for a vehicle stopped at one of two positions."""
    vid = rng.choice(VIDS[:5])
    pos = rng.choice([264_000, 264_001])
    time_s = rng.choice(BOUNDARIES_S[:5]) + rng.randrange(-600, 300, 30)
    reports = []
    for _ in range(rng.randint(3, 12)):
        reports.append((time_s, vid, 0, 0, 2, 0, 50, pos))
        time_s += rng.choice([30, 30, 30, 30, 60, 90, 91])
    return reports


def _generate_convoy(rng: random.Random) -> list[tuple]:
    """Generate reports for three vehicles just inside or outside the proximity threshold for about five miles."""
    start_s = rng.choice(BOUNDARIES_S) - rng.randrange(200)
    first_vid = rng.randrange(100, 160)
    return [
        (
            start_s + 60 * mile + rng.choice([0, 1, 2, 2, 3]),
            first_vid + vid_offset,
            40,
            0,
            3,
            0,
            40 + mile,
            pos,
        )
        for vid_offset in range(3)
        for mile in range(7)
        for pos in [(40 + mile) * 5280 + rng.choice([0, 100, 200, 300, 301])]
    ]


def _generate_extreme_time_reports() -> list[tuple]:
    """Generate entry, stop, speeding and exit reports with ordinary ids and timestamps near the BIGINT limits."""
    trip = [
        (0, 0, 70),
        (1, 1, 70),
        *((time_s, 2, 0) for time_s in range(10, 400, 60)),
        (430, 4, 90),
        (460, 1, 20),
    ]
    return [
        (start_s + time_s, vid, spd, 0, lane, 0, 50, 264_000, received_s, N_DELIVERIES)
        for start_s, received_s in ((LONG_MIN, 95_000), (LONG_MAX - 460, 200_000))
        for vid in (1, 2)
        for time_s, lane, spd in trip
    ] + [
        (0, 3, 50, 1, 1, 0, 50, 264_000, received_s, 1)
        for received_s in (LONG_MIN, LONG_MAX)
    ]


def _simulate_arrivals(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    """Append an arrival time and delivery number to each report, simulating late and duplicate arrivals."""
    rows = []
    for report in reports:
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            received_s = (report[0] or 0) + rng.choice(
                [0, 0, 0, 0, 1, 2, -5, 60, 600, 4000, 30_000]
            )
            rows.append(
                (*report, received_s, 1 + (received_s > 2000) + (received_s > 12_000))
            )
    rng.shuffle(rows)
    return rows


def _corrupt_field(rng: random.Random, report: tuple) -> tuple:
    """Return a copy of the report with one field set to null or an extreme value."""
    index = rng.randrange(len(report))
    value = rng.choice([None, INT_MIN, INT_MAX]) if index >= 2 else None
    return (*report[:index], value, *report[index + 1 :])


def make_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tracks = [
        generate(rng)
        for generate, n_tracks in (
            (_generate_erratic_vehicle, 220),
            (_generate_stopped_vehicle, 70),
            (_generate_convoy, 25),
        )
        for _ in range(n_tracks)
    ]
    clean_reports = [report for track in tracks for report in track]
    corrupted_reports = [
        _corrupt_field(rng, report) for report in rng.sample(clean_reports, 250)
    ]
    reports = (
        _simulate_arrivals(rng, [*clean_reports, *corrupted_reports, (None,) * 8])
        + _generate_extreme_time_reports()
    )

    other_traffic = [
        report for _ in range(90) for report in _generate_erratic_vehicle(rng)
    ]
    corrections = [
        (*report[:2], rng.choice(SPEEDS), *report[3:])
        for report in rng.sample(clean_reports, 150)
    ]
    lines = [
        (",".join(map(str, row[:8])), *row[8:])
        for row in _simulate_arrivals(rng, other_traffic + corrections)
    ]
    lines += [(line, 5, 1) for line in EDGE_CASE_LINES * 2]
    lines.append((f"{LONG_MAX},3,70,0,4,0,50,6", 99_000, N_DELIVERIES))

    zones = [
        (49, 51, 60, 1800),
        (49, 51, 60, 1800),
        (50, 50, -5, 1),
        (INT_MIN, INT_MAX, 61, 7),
        (48, 400, 40, LONG_MAX),
        (52, 48, 60, 900),
        (49, 51, 60, 0),
        (49, 51, 60, -60),
        (49, None, 60, 60),
        (49, 51, None, 60),
    ]
    vehicle_classes = [
        "car",
        "Car ",
        " TRUCK",
        "van",
        "",
        " ",
        None,
        "unknown",
        "\tvan",
        "\N{LATIN CAPITAL LETTER AE}",
    ]
    checks = [
        (
            rng.choice([vid] * 9 + [None]),
            time_s + rng.choice([0, 0, 1, -1, -30_000]),
            rng.choice(vehicle_classes),
        )
        for time_s, vid, *_ in rng.sample(clean_reports, 80)
        for _ in range(2)
    ]
    incidents = []
    for incident_id in range(40):
        start_s = rng.choice(BOUNDARIES_S) + rng.choice([-300, -30, 0, 30, 1800])
        end_s = rng.choice(
            [
                None,
                start_s,
                start_s - 60,
                start_s + 30,
                start_s + 900,
                start_s + 10**7,
                LONG_MAX,
            ]
        )
        location = map(
            rng.choice,
            ([0, 0, 0, 1, 7, None], [0, 0, 1, 1, 2, None], [48, 50, 53, INT_MAX, None]),
        )
        incidents += [
            (incident_id, *location, start_s, end_s, "crash", None)
        ] * rng.choice([1, 1, 2])

    return {
        "position_reports": reports,
        "report_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "speed_zones": [
            (zone_id, *zone) for zone_id, zone in enumerate(zones, start=-1)
        ],
        "vehicle_checks": checks,
        "incident_log": incidents,
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
