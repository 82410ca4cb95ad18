"""A full set of small input tables covering the edge cases the jobs must handle.

All data is synthetic, including the deliberately malformed dates, CSV files and JSON reports.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from patronscope.sources.csv_files import HEADER

SKEWED_CUSTOMER_ID = 77.0
COVARIANCE = [0.2, 0.01, -0.02, 0.01, 0.05, 0.03, -0.02, 0.03, 0.1]

VALID_DATES = [
    "3/10/2024 2:30",
    "11/3/2024 1:30",
    "02/29/2024 00:00",
    "12/31/2024 23:59",
    "10/1/2024 0:00",
]
INVALID_DATES = [
    None,
    "",
    "soon",
    "2/30/2024 10:15",
    "2/29/2023 10:15",
    "13/5/2024 9:40",
    "0/5/2024 9:40",
    "7/14/2024 24:00",
    "7/14/2024 9:60",
    "7/14/2024 9:5",
    "7/14/24 9:05",
    "7/14/0000 9:05",
    "007/14/2024 9:05",
    " 7/14/2024 9:05",
    "7/14/2024 9:05 ",
    "7/14/2024 9:05\n",
    "7/14/2024  9:05",
    "7/14/2024 9:05:00",
    "2024-07-14 09:05",
    "٧/14/2024 9:05",
]

VALID_RECORDS = [
    'B1,S1,"Mug, ""large""",2,1/5/2025 9:00,1.25,4200.0,Côte Sud',
    'B1,"",  padded  ,"3",1/5/2025 9:00,"0.5","10",',
    ",,,,,,,",
    "B2,S\\1,back\\slash\\,007,junk,-0.00005,-3,North",
    '#3,"\\""",tab\there,-2147483648,,12345678901234567890.5,,"null"',
    "B4,S1,lone\rreturn,2147483647,1/6/2025 9:00,0.001,2,North\x85",
]
MALFORMED_RECORDS = [
    " ",
    "B5,S1,too few,1,1/5/2025 9:00,1,2",
    "B5,S1,too many,1,1/5/2025 9:00,1,2,North,",
    'B5,S1,stray " quote,1,1/5/2025 9:00,1,2,North',
    'B5,S1,"closed" early,1,1/5/2025 9:00,1,2,North',
    'B5,S1,"never closed,1,1/5/2025 9:00,1,2,North',
    "B5,S1,x,2147483648,1/5/2025 9:00,1,2,North",
    "B5,S1,x,1.0,1/5/2025 9:00,1,2,North",
    "B5,S1,x,+1,1/5/2025 9:00,1,2,North",
    "B5,S1,x, 1,1/5/2025 9:00,1,2,North",
    "B5,S1,x,1,1/5/2025 9:00,1e3,2,North",
    "B5,S1,x,1,1/5/2025 9:00,.5,2,North",
    "B5,S1,x,1,1/5/2025 9:00,1,NaN,North",
    HEADER,
]

EDGE_CASE_REPORTS = [
    "",
    "  \n",
    "null",
    "[]",
    '[{"ari": 0.5}]',
    '"text"',
    " \n{ }\t",
    '{"ari": 0.5, "ari_status": "CRIT',
    '{"ari": 0.5} trailing',
    '{"ari": 0.5}{"ari": 0.6}',
    '{"ari": 0.5},{"ari": 0.6}',
    '{"ari": 0.5}]',
    "{'ari': 0.5}",
    '{"ari": "0.5", "run_period": 7, "overall_status": null, "ari_status": ["WARNING"], "silhouette_drop": true}',
    '{"ari": 1, "centroid_shift_mean": 2e-1, "centroid_shift_max": -3, "ARI_STATUS": "WARNING"}',
    '{"ari": 0.1, "ari": 0.7, "ari_status": "WARNING", "run_period": "x", "run_period": 3}',
    '{"extra": {"ari": 0.1, "ari": 0.2}, "silhouette_status": "CRITICAL", "run_period": " caf\\u00e9 \\"1\\" "}',
    '{"ari": {"a": 1, "a": 2}, "ari_status": "warning", "centroid_shift_status": "WARNING"}',
    '{"cluster_profile_flags": null}',
    '{"cluster_profile_flags": [{"0": {"status": "WARNING"}}]}',
    '{"cluster_profile_flags": "{\\"0\\": {\\"status\\": \\"WARNING\\"}}"}',
    '{"cluster_profile_flags": {"2": null, "10": 4, "a": "WARNING", "": [{"status": "WARNING"}]}}',
    '{"cluster_profile_flags": {"1": {"max_drift": 1}, "1": {"status": "STABLE", "status": "CRITICAL"}}}',
    '{"cluster_profile_flags": {"1": {}, "1": {}, "2": "{\\"status\\": \\"WARNING\\"}"}}',
    '{"cluster_profile_flags": {"0": {}}, "cluster_profile_flags": {"3": {"max_drift": "1", "status": 2}}}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "transactions_raw": _generate_transactions(rng),
        "transaction_files": _generate_deliveries(rng),
        **_generate_archive_tables(rng),
        **_generate_monitoring_tables(rng),
        **_generate_order_tables(rng),
    }


def make_csv_bytes(records: list[str], line_ending: str = "\n") -> bytes:
    return (line_ending.join([HEADER, *records]) + line_ending).encode("latin-1")


def _generate_transactions(rng: random.Random) -> list[tuple]:
    """Generate skewed transactions, with a third of the rows belonging to one customer.

    Customer IDs vary in length so that lexicographic and numeric ordering differ.
    """
    customer_ids = [float(rng.randrange(10 ** rng.randint(1, 12))) for _ in range(90)]
    customer_ids += [
        2.0,
        10.0,
        100.0,
        10.75,
        -3.0,
        -0.5,
        0.0,
        -0.0,
        None,
        nan,
        inf,
        -inf,
    ]
    rows = []
    for i in range(420):
        customer_id = SKEWED_CUSTOMER_ID if i % 3 == 0 else rng.choice(customer_ids)
        invoice_no = (
            rng.choice([None, "", "a1", "A1", "A1 "])
            if rng.random() < 0.12
            else f"I{i}"
        )
        ts = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(525_000))
        country = rng.choice(
            ["North"] * 9 + ["South"] * 3 + ["north", "North ", "", None]
        )
        for _ in range(rng.randint(1, 4)):
            date_str = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02d}"
            date_str = (
                rng.choice(VALID_DATES + INVALID_DATES)
                if rng.random() < 0.08
                else date_str
            )
            quantity = (
                rng.choice([None, 0, -2]) if rng.random() < 0.1 else rng.randint(1, 12)
            )
            price = round(rng.uniform(0.1, 30), 3)
            price = (
                rng.choice([None, nan, inf, -inf, 0.0, -4.5, 1.00005, 0.123449])
                if rng.random() < 0.15
                else price
            )
            description = rng.choice([None, ' "Théière", blue '])
            rows.append(
                (
                    invoice_no,
                    "S1",
                    description,
                    quantity,
                    date_str,
                    price,
                    customer_id,
                    country,
                )
            )
    rows += [
        ("L1", None, None, 1, date_str, 2.0, 5.0, "Lonely")
        for date_str in VALID_DATES + INVALID_DATES
    ]
    rows += [(None, None, None, 1, "5/5/2024 5:05", None, 6.0, "North")]
    rows += [
        ("Big", None, None, 2_000_000_000, "5/5/2024 5:05", price, 8.0, "North")
        for price in (9e9, -9e9)
    ]
    return rows + rng.sample(rows, 40)


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    def make_records(count: int) -> list[str]:
        return [
            f"I{rng.randrange(380, 470)},S1,Cup,{rng.randint(-1, 9)},"
            f"{rng.randint(1, 3)}/{rng.randint(1, 28)}/2025 9:30,"
            f"{rng.randint(1, 900) / 100},{rng.choice([77, 77, 77, 2, 10, *range(500, 530)])},North"
            for _ in range(count)
        ]

    files = [
        (
            "corrected.csv",
            make_csv_bytes(
                ["T1,S1,Taken back,1,3/30/2025 9:00,5,999,North", *make_records(10)]
            ),
        ),
        ("emptied.csv", make_csv_bytes(make_records(10))),
        ("spoiled.csv", make_csv_bytes(make_records(10))),
        ("repaired.csv", b"garbage"),
        (
            "mixed.csv",
            make_csv_bytes(VALID_RECORDS[:4] + MALFORMED_RECORDS + VALID_RECORDS[:2]),
        ),
        (
            "windows.csv",
            b"\r\n\n"
            + make_csv_bytes([*make_records(30), "", *VALID_RECORDS[4:]], "\r\n"),
        ),
        ("../no last newline + 100%.csv", make_csv_bytes(make_records(30)).rstrip()),
        ("_hidden", make_csv_bytes(make_records(5))),
        ("header only.csv", HEADER.encode()),
        ("blank.csv", b"\n\r\n"),
        ("marked.csv", b"\xef\xbb\xbf" + make_csv_bytes(make_records(2))),
        ("lower.csv", make_csv_bytes(make_records(2)).lower()),
        (
            "longer.csv",
            make_csv_bytes(make_records(2)).replace(b"Country", b"Country "),
        ),
        ("Corrected.csv", make_csv_bytes(make_records(3))),
        ("corrected.csv", make_csv_bytes(make_records(12))),
        ("emptied.csv", b""),
        ("spoiled.csv", b"Invoice;Amount\n1;2\n"),
        ("repaired.csv", make_csv_bytes(make_records(20))),
    ]
    # Arrival times are in reverse order, because only the file ID may determine which delivery is the latest.
    return [
        (3 * i - 5, name, datetime(2025, 2, 28 - i), content)
        for i, (name, content) in enumerate(files)
    ]


def _generate_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_snapshot(
        period: str, customer_ids, clusters: list[int], components: list[int | None]
    ) -> list[tuple]:
        rows = []
        for customer_id in customer_ids:
            cluster = (
                clusters[len(str(customer_id)) % len(clusters)]
                if rng.random() < 0.8
                else rng.choice(clusters)
            )
            monetary = rng.choice(
                [
                    0.0,
                    -12.5,
                    0.12345,
                    round(rng.lognormvariate(4 + cluster % 3, 1), 3),
                    80.125,
                ]
            )
            features = rng.randint(1, 40) * (1 + cluster), rng.randint(0, 4), monetary
            rows.append(
                (period, str(customer_id), *features, cluster, rng.choice(components))
            )
        return rows

    edge_case_ids = ["007", "7 ", "", 'a,"b"', "two\nlines", "é"]
    snapshots = [
        *make_snapshot("2023-01-01", range(1, 8), [0], [None]),
        *[("2023-02-01", str(i), 0, 1, 0.0, i % 2, i % 3) for i in range(1, 13)],
        *make_snapshot(
            "2023-03-01",
            [*range(1, 130), *edge_case_ids],
            [0, 1, 2, 3],
            [0, 1, 2, None],
        ),
        *make_snapshot(
            "2023-03-01 manual", [*range(20, 141), *edge_case_ids], [3, 2, 1, 0], [5]
        ),
        *make_snapshot("2023-04-01", [9000], [2], [1]),
        *make_snapshot("2023-05-01", [9000, *range(1, 60)], [0, 1, 2, 3, 7], [0, 1]),
        *make_snapshot(
            "2023-06-01", [*range(1, 124), 1000], [0, 1, 2, 3], [0, 1, 2, 3, None]
        ),
    ]
    cluster_ids = {
        "2023-01-01": [0],
        "2023-03-01": [0, 1, 2, 3],
        "2023-03-01 manual": [0, 1, 2, 3],
        "2023-04-01": [0, 1, 2, 4],
        "2023-05-01": [0, 1, 2, 3, 4],
        "2023-06-01": [0, 1, 2, 3],
        "2023-07-01": [1, 3, 4, 8, 9],
    }
    centroids = [
        (period, i, *[round(rng.gauss(0, 0.8), 3) for _ in range(3)])
        for period, ids in cluster_ids.items()
        for i in ids
    ]
    # The latest model has two identical centres and one that is far from all customers.
    centroids[-2:] = [
        ("2023-07-01", 8, *centroids[-3][2:]),
        ("2023-07-01", 9, -90.0, -90.0, -90.0),
    ]
    scalers = [
        (
            period,
            rng.uniform(60, 120),
            rng.uniform(60, 100),
            3.0,
            rng.uniform(1, 4),
            500.0,
            rng.uniform(300, 900),
        )
        for period in [*list(cluster_ids)[1:], "2023-08-01"]
    ]
    mixtures = [
        (
            period,
            i,
            rng.uniform(0.1, 0.5),
            [rng.gauss(0, 1) for _ in range(3)],
            [v * (1 + i) for v in COVARIANCE],
        )
        for period in ("2023-03-01", "2023-06-01", "2023-09-01")
        for i in (0, 2, 5)
    ]
    mixtures.append(("2023-06-01", 6, 0.1, [-500.0, -500.0, -500.0], COVARIANCE))
    return {
        "segment_snapshots": rng.sample(snapshots, len(snapshots)),
        "saved_centroids": rng.sample(centroids, len(centroids)),
        "saved_scalers": scalers,
        "saved_mixtures": mixtures,
    }


def _generate_monitoring_tables(rng: random.Random) -> dict[str, list[tuple]]:
    environments = ["main"] * 4 + ["Main", "east/west", "", "späti", "quiet"]
    periods = [f"2024-10-{day:02d}" for day in range(1, 12)] + ["2024-10-03 manual"]
    statuses = ["STABLE", "WARNING", "CRITICAL"]

    def sample_metric(*boundary_values: float) -> float | None:
        return rng.choice([None, nan, *boundary_values])

    def sample_ari() -> float | None:
        return sample_metric(0.8, 0.7999, 0.6, 0.5999, -0.1, 1.0)

    def sample_shift() -> float | None:
        return sample_metric(0.0, 0.1, 0.4999, 0.5, 0.9999, 1.0)

    def sample_silhouette() -> float | None:
        return sample_metric(0.3, 0.35, 0.4, 0.5, 0.55, 0.6, 0.61)

    def sample_drift() -> list[tuple] | None:
        clusters = range(rng.randint(0, 2))
        drifts = [
            (i, *[sample_metric(0.0, 0.01, 0.1499, -0.15, 0.2999) for _ in range(3)])
            for i in clusters
        ]
        return rng.choice([None, drifts, drifts, drifts + [(9, -0.3, 0.0, 1e9)]])

    def sample_key() -> tuple[str, str]:
        return rng.choice(environments), rng.choice(periods)

    history = [
        (
            i,
            *sample_key(),
            sample_ari(),
            sample_silhouette(),
            sample_shift(),
            rng.choice(statuses),
        )
        for i in rng.sample(range(500), 70)
    ]
    history += [
        (600, "once", periods[0], 0.9, 0.5, 0.1, "STABLE"),
        (601, "main", "2024-12-30", 0.9, 0.6123, 0.1, "STABLE"),
        (602, "main", "2025-01-06", 0.9, 0.1, 0.1, "STABLE"),
    ]
    check_ids = rng.sample(range(500), 120)
    checks = [
        (
            i,
            *sample_key(),
            sample_ari(),
            sample_shift(),
            sample_shift(),
            sample_silhouette(),
            sample_silhouette(),
            sample_drift(),
        )
        for i in check_ids
    ]
    checks.append(
        (600, "blind", periods[0], None, nan, None, 0.5, None, [(0, None, nan, None)])
    )
    metric_names = [
        "ari",
        "centroid_shift",
        "silhouette_drop",
        "profile_drift",
        "ARI",
        "colour",
    ]
    thresholds = [
        (environment, f"{name}_{level}", sample_metric(0.0, 0.05, 0.2, 0.6, 0.9, inf))
        for environment in ("main", "", "east/west", "elsewhere")
        for name in metric_names
        for level in ("warning", "critical")
    ]
    flags = {
        str(i): {"max_drift": i / 10, "status": status}
        for i, status in enumerate(statuses)
    }
    valid_report = {
        "run_period": periods[0],
        "overall_status": "CRITICAL",
        "ari": 0.7,
        "ari_status": "WARNING",
    }
    bodies = [
        json.dumps(valid_report | {"cluster_profile_flags": flags}, indent=2),
        *EDGE_CASE_REPORTS,
    ]
    return {
        "stability_history": history,
        "check_results": checks,
        "threshold_settings": thresholds,
        "report_files": [
            (i, rng.choice(environments), f"report_{i}.json", body)
            for i, body in enumerate(bodies)
        ],
    }


def _generate_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def sample_timestamp() -> datetime:
        return datetime(2024, 1, 1) + timedelta(seconds=rng.uniform(0, 2e7))

    return {
        "orders": [
            (
                i,
                maybe_replace(rng.randint(1, 37), None, -4),
                maybe_replace(sample_timestamp(), None),
            )
            for i in range(120)
        ],
        "lineitem": [
            (
                rng.randrange(130),
                maybe_replace(rng.randrange(25), None),
                maybe_replace(
                    float(rng.randint(1, 9)),
                    None,
                    nan,
                    inf,
                    0.0,
                    -1.0,
                    0.00004,
                    1.23455,
                ),
                rng.choice(["R", "r", "A", "N", None]),
            )
            for _ in range(400)
        ],
        "part": [
            (i, maybe_replace(round(rng.uniform(1, 99), 5), None, nan, inf, -1.0))
            for i in range(22)
        ],
    }
