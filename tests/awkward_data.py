"""A small synthetic market dataset with far more data quality issues than real data.

It spans a DST transition, a month boundary and long gaps, and contains non-finite values, unusual
zone codes, malformed feed text, exact duplicates, revisions and one heavily duplicated record.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from gridspread.plans.defaults import AS_OF
from tests.support import INF, NAN, QUARTER_HOUR, write_dataset

HOUR = timedelta(hours=1)

ZONES = [
    ("DE_LU", "DE", "WEST"),
    ("FR", "FR", "WEST"),
    ("NL", None, "WEST"),
    ("NO_1", "NO", "NORTH"),
    ("NO_2", "NO", "NORTH"),
    ("Å/1 x=%", "NO", None),
    ("BLANK", "BE", "WEST"),
    ("SILENT", "BE", "WEST"),
]
PAIRS = [
    (7, "DE_LU", "FR"),
    (-3, "DE_LU", "NL"),
    (2**40, "FR", "DE_LU"),
    (11, "NO_2", "DE_LU"),
    (12, "NO_1", "NO_2"),
    (13, "FR", "NL"),
    (14, "FR", "BLANK"),
    (15, "FR", "SILENT"),
    (16, "UNLISTED", "FR"),
    (17, "Å/1 x=%", "NO_1"),
    (18, "NL", "NL"),
]
PRICED_ZONES = ["DE_LU", "FR", "NL", "NO_1", "NO_2", "Å/1 x=%", "UNLISTED"]
BORDERS = [
    ("DE_LU", "FR"),
    ("FR", "NL"),
    ("NL", "DE_LU"),
    ("NO_2", "DE_LU"),
    ("NO_1", "TRANSIT"),
    ("TRANSIT", "NO_2"),
]

BAD_ZONES = [None, "", "fr", " FR"]
BAD_TIMES = [
    None,
    "",
    "2026-04-13",
    "2026-04-13T11:00:00",
    "2026-02-30T01:00:00Z",
    "2026-04-12T24:00:00Z",
]
EDGE_CASE_PRICES = [
    None,
    "",
    " NaN ",
    " 7.50 ",
    "nan",
    "1e3",
    "+4",
    "5.",
    ".5",
    "3,5",
    "−2",
    "Infinity",
    "9" * 400,
    "4\n",
    '"a",\n\\b',
]


def _generate_timestamps() -> list[datetime]:
    periods = [
        (datetime(2023, 12, 31, 20, tzinfo=UTC), HOUR, 8),
        (datetime(2026, 2, 10, tzinfo=UTC), HOUR, 110),
        (datetime(2026, 3, 28, 18, tzinfo=UTC), HOUR, 90),
        (AS_OF - 74 * HOUR, HOUR, 44),
        (AS_OF - 30 * HOUR, QUARTER_HOUR, 128),
    ]
    return [
        start + step * index
        for start, step, length in periods
        for index in range(length)
    ]


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.05 else value


def _prices(rng: random.Random) -> list[tuple]:
    rows = []
    shocks = dict.fromkeys(PRICED_ZONES, 0.0)
    for index, timestamp in enumerate(_generate_timestamps()):
        base_price = rng.choice([0.0, -12.5, 40.0, round(rng.uniform(-30, 90), 2)])
        for zone in PRICED_ZONES:
            if rng.random() < (0.4 if shocks[zone] else 0.08):
                shocks[zone] = 0.0 if shocks[zone] else rng.uniform(-150, 300)
            is_missing = (zone == "NO_1" and 100 < index < 290) or (
                zone == "NO_2" and timestamp.minute % 30
            )
            if not is_missing and rng.random() > 0.06:
                rows.append(
                    (
                        timestamp,
                        zone,
                        _maybe_corrupt(
                            rng,
                            round(base_price + shocks[zone] * rng.uniform(0.9, 1.3), 2),
                        ),
                    )
                )
        if index % 40 == 0:
            rows.append((timestamp + timedelta(minutes=7), "BLANK", None))
    return rows


def _generate_feed(
    rng: random.Random, prices: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    records, request_ids = [], {}
    for timestamp, zone, price in prices:
        for _ in range(rng.choice([0, 1, 1, 3])):
            delay = rng.choice(
                [0, 0, 0, 1, 1, 1, 14, 15, 200, 48 * 60, 48 * 60 + 1, 9000, -600]
            )
            received_at = timestamp + timedelta(minutes=delay)
            kind = (
                "trial" if timestamp.day == 1 else "backfill" if delay > 120 else "poll"
            )
            request_id = request_ids.setdefault(
                (zone, kind, received_at), len(request_ids)
            )
            offset = timezone(rng.choice([0, 2, -3.5]) * HOUR)
            iso_timestamp = (
                timestamp.astimezone(offset).isoformat().replace("+00:00", "Z")
            )
            fields = [
                request_id,
                received_at,
                zone,
                iso_timestamp,
                str(price if rng.random() < 0.9 else 1.25),
            ]
            for index, edge_cases in enumerate(
                [[None, -1], [None], BAD_ZONES, BAD_TIMES, EDGE_CASE_PRICES]
            ):
                if rng.random() < 0.04:
                    fields[index] = rng.choice(edge_cases)
            records.append((received_at + rng.random() * HOUR, fields))

    feed = [
        (3 * seq, *fields)
        for seq, (_, fields) in enumerate(sorted(records, key=lambda record: record[0]))
    ]
    request_log = [
        (
            request_id,
            zone,
            kind,
            sent_at - 2 * HOUR,
            sent_at,
            sent_at,
            rng.choice([None, None, "", "busy\nretry later"]),
        )
        for (zone, kind, sent_at), request_id in {
            **request_ids,
            ("SILENT", "poll", AS_OF): len(request_ids),
        }.items()
    ]
    return feed + rng.sample(feed, 50) + [feed[-200]] * (len(feed) // 2), request_log


def _generate_reports(
    rng: random.Random, series_keys: list[tuple], step: timedelta, values: list[float]
) -> list[tuple]:
    reports = [
        (AS_OF - step * index, *key, _maybe_corrupt(rng, rng.choice(values)))
        for key in series_keys
        for index in range(40 * HOUR // step)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    rng.shuffle(reports)
    sequenced_reports = [(seq, *report) for seq, report in enumerate(reports)]
    return sequenced_reports + rng.sample(sequenced_reports, 30)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    prices = _prices(rng)
    feed, requests = _generate_feed(rng, prices)
    links = BORDERS + [(to_zone, from_zone) for from_zone, to_zone in BORDERS]
    plants = [
        (zone, kind)
        for zone in PRICED_ZONES[:4]
        for kind in ("wind", "solar", "gas", "storage")
    ] + [("NO_2", "hydro")]
    return write_dataset(
        folder,
        zones=ZONES,
        zone_pairs=PAIRS,
        prices=[row for row in prices if rng.random() > 0.1],
        price_feed=feed,
        feed_requests=requests,
        intraday_prices=_generate_reports(
            rng, [("FR",), ("UNLISTED",)], QUARTER_HOUR, [-5.0, 31.2, 77.7]
        ),
        link_flows=_generate_reports(
            rng,
            links,
            2 * QUARTER_HOUR,
            [0.0, -0.0, -10.0, 333.3, 500.0, 900.0, 1200.0],
        ),
        link_capacity=_generate_reports(
            rng,
            links[1:],
            2 * QUARTER_HOUR,
            [0.0, -1.0, 1000.0, 1000.0, 1000.0, 1000.0],
        ),
        zone_generation=_generate_reports(
            rng, plants, 2 * QUARTER_HOUR, [-50.0, 0.0, 10.5, 200.0, 731.0]
        ),
    )
