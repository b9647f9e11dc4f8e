"""Helpers for building small test datasets. All data is synthetic, and much is deliberately invalid."""

import csv
import io
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from growthledger.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}
COLUMN_DEFAULTS = {"loaded_at": datetime(2023, 1, 1, 3)}
URL_PARAMETERS = [
    "",
    "utm_source=search&utm_medium=cpc&utm_campaign=Promo&utm_content=Video",
    "utm_source=search&utm_campaign=promo#top",
    "utm_source=Feed&utm_campaign=NaN&utm_content=nan",
    "utm_campaign=a%20B$c&utm_content=image&utm_source=feed",
    "old_utm_campaign=x&utm_campaign=y&utm_source=mail",
    "utm_campaign=&utm_source=&utm_campaign=ЗНИЖКА ",
    "UTM_CAMPAIGN=x&utm_source=mail",
]
CAMPAIGN_NAMES = ["Always On", "always on", "Зима", 'Sale, "big"', "😀", "ｚ", ""]


def write_table(path: Path, table: str, rows: Sequence[tuple | dict]) -> None:
    """Write tuple or dict rows to Parquet. Dates, timestamps and decimals may be given as strings."""
    schema = TABLES[table]
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]

    def get_value(row: dict, name: str):
        value = row.get(name, COLUMN_DEFAULTS.get(name))
        return (
            TEXT_PARSERS.get(schema[name], str)(value)
            if isinstance(value, str)
            else value
        )

    arrays = {
        name: pa.array(
            [get_value(row, name) for row in records], ARROW_TYPES[data_type]
        )
        for name, data_type in schema.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(data_dir: Path, **rows: Sequence[tuple | dict]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in TABLES:
        write_table(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def csv_record(fields: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format the fields as one RFC 4180 record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_tables(seed: int, num_rows: int = 400) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables with many ties, nulls, duplicates and skewed keys."""
    rng = random.Random(seed)

    def sample(values: Sequence):
        """Return None (6%), the first value (30%) or a uniformly chosen value."""
        draw = rng.random()
        return None if draw < 0.06 else values[0] if draw < 0.36 else rng.choice(values)

    def generate_fact_rows(row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(num_rows)]
        rows += rng.choices(rows[: num_rows // 20 + 1], k=num_rows // 8)
        return rng.sample(rows, len(rows))

    # These timestamps span New York's DST gap, 02:00 to 03:00 on 14 March 2021.
    start_ts = datetime(2021, 3, 14, 1)
    timestamps = [start_ts + timedelta(minutes=30 * step) for step in range(8)]
    timestamps += [ts + timedelta(microseconds=1) for ts in timestamps[::3]]
    timestamps += [
        ts + timedelta(days=days) for ts in timestamps[:4] for days in (-1, 7, 30)
    ]
    months = [
        date(2020 + index // 12, index % 12 + 1, 1)
        for index in range(9, 30)
        if index != 20
    ]
    dates = [
        month + timedelta(days=offset) for month in months for offset in (0, 12, 13, 27)
    ]
    ad_dates = [
        date(2021, 3, 1) + timedelta(days=offset) for offset in range(40)
    ] + dates[::9]
    load_times = [datetime(2021, 3, day, 2, 30) for day in (2, 9, 14, 15, 30)]
    amounts = ["4.99", "0.00", "-4.99", "2.01", "2.00", "19.99", "-30.00"]
    counts = [200, 0, 1, 57, 201, 4000, -100]
    floats = [1.0, 0.0, 2.5, 2.501, 3.0, -1.5, 40.0, 1e9, math.nan, math.inf, -math.inf]
    date_strings = [str(day) for day in dates[8:70:3]] + ["Total", ""]
    date_strings += [
        "2021-02-30",
        "2021-3-1",
        " 2021-03-01",
        "2021-03-01\n",
        "0000-01-01",
    ]
    funnel_steps = [
        "view",
        "click",
        "click",
        "signup",
        "purchase",
        "purchase",
        "View",
        "scroll",
    ]
    multiselect_answers = [
        "Python;Go",
        "Go",
        " python ;Go;Go;",
        "MicroPython",
        "ONLINE;Blogs",
        "\tGo",
        ";",
        "",
    ]

    def generate_ad_fields() -> tuple:
        return (
            *(sample(counts) for _ in range(6)),
            sample(URL_PARAMETERS),
            rng.choice(load_times),
        )

    tables = {
        "games_payments": generate_fact_rows(
            lambda: (
                sample(range(40)),
                sample(CAMPAIGN_NAMES),
                sample(dates),
                sample(amounts),
                rng.choice(load_times),
            )
        ),
        "games_paid_users": [
            (
                user_id,
                sample(["en", "EN", "uk", ""]),
                sample([False, True]),
                sample([25, -1, 0, 30, 999]),
            )
            for user_id in range(0, 50, 1 + seed % 2)
        ],
        "facebook_campaign": [
            (campaign_id, sample(CAMPAIGN_NAMES)) for campaign_id in range(8)
        ],
        "facebook_adset": [
            (adset_id, sample(CAMPAIGN_NAMES), sample(range(10)))
            for adset_id in range(10)
        ],
        "facebook_ads_basic_daily": generate_fact_rows(
            lambda: (
                sample(ad_dates),
                sample(range(10)),
                sample(range(12)),
                *generate_ad_fields(),
            )
        ),
        "google_ads_basic_daily": generate_fact_rows(
            lambda: (
                sample(ad_dates),
                sample([*CAMPAIGN_NAMES, *"abcdefgh"]),
                sample(CAMPAIGN_NAMES),
                *generate_ad_fields(),
            )
        ),
        "facebook_ads_data": generate_fact_rows(
            lambda: (
                sample(date_strings),
                sample(CAMPAIGN_NAMES * 6 + list("abcdefghijklmnop")),
                *(sample(counts) for _ in range(4)),
                sample(floats),
            )
        ),
        "funnel_events": generate_fact_rows(
            lambda: (
                sample(range(12)),
                sample(dates[20:26]),
                sample(timestamps),
                sample(funnel_steps),
                sample(URL_PARAMETERS),
            )
        ),
        "ab_test_data": generate_fact_rows(
            lambda: (
                sample(range(90)),
                sample(timestamps),
                sample(["a", "b", "b", "b", "a", "A", "c"]),
                sample([0, 1, 1, 0, 2]),
                sample([1, 2, 3] * 10 + list(range(4, 20))),
                sample(["phone", "tablet", ""]),
            )
        ),
        "survey_results_public": generate_fact_rows(
            lambda: (
                sample(range(num_rows)),
                sample(floats),
                sample(["Remote", "remote", "On site", " Remote", "a;b", ""]),
                sample(multiselect_answers),
                sample(multiselect_answers),
                sample(CAMPAIGN_NAMES * 6 + list("abcdefghijklmnop")),
                sample(floats),
                sample(["Bachelor", "Master", ""]),
            )
        ),
        "survey_results_schema": [
            (name, sample(["?"]), sample(["single"]), sample([True, False]))
            for name in ("work_exp", "country", "ed_level", "Remote_Work", "consent")
        ],
    }
    return tables | {"export_records": _build_csv_records(tables, rng)}


def _build_csv_records(
    tables: dict[str, list[tuple]], rng: random.Random
) -> list[tuple]:
    """Serialize the file-based source tables as CSV records, deliberately corrupting some."""
    dirty_values = [
        "NA",
        "#N/A N/A",
        "null",
        " NA",
        "1,5",
        "+7",
        "007",
        "1e3",
        ".5",
        "1.",
        " 1",
        "1d",
    ]
    dirty_values += [
        "inf",
        "+inf",
        "Infinity",
        "2147483648",
        "9223372036854775808",
        "٣",
        "\ufeff1",
    ]
    dirty_values += [
        'say "hi"\r\nthen\rgo\n',
        "back\\",
        '"',
        "2021-03-14 02:30:00.1234567",
    ]
    dirty_values += [
        "2021-03-14T02:30:00",
        "2021-03-14 24:00:00",
        "2020-02-29 23:59:59.5",
    ]
    datasets = {
        "ads": "facebook_ads_data",
        "experiment": "ab_test_data",
        "survey": "survey_results_public",
    }
    records = []
    for dataset, table in datasets.items():
        header = csv_record(list(TABLES[table]))
        records += [
            (dataset, f"{dataset} 0.csv", 0, text)
            for text in (f"\ufeff{header}", header)
        ]
        records += [
            (dataset, f"{dataset} 1.csv", 1, ""),
            (dataset, f"{dataset} 2.csv", 0, header),
        ]
        for row_index, row in enumerate(tables[table]):
            fields = [
                rng.choice(dirty_values) if rng.random() < 0.1 else field
                for field in row
            ]
            fields = rng.choices([fields, fields[:-1], [*fields, ""]], [18, 1, 1])[0]
            text = csv_record(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
            records.append(
                (dataset, f"{dataset} {row_index % 2}.csv", row_index // 4 + 1, text)
            )
    return [(record_id, *record) for record_id, record in enumerate(records)]
