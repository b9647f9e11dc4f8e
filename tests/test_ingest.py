"""Tests for CSV ingestion, profiling and the quality audit against Python reference results."""

import csv
import io
import math
import random
import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from growthledger.plans import ingest
from growthledger.plans.ingest.exports import LAYOUTS
from growthledger.plans.ingest.quality import AUDITED_TABLES, FILE_INPUTS
from growthledger.sources.csv_fields import MISSING_TOKENS, parse_records
from growthledger.sources.csv_files import read_csv_records, read_csv_table
from growthledger.sources.published import latest_commit, read_published
from growthledger.sources.schemas import TABLES
from growthledger.sources.tables import SchemaError
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import csv_record, read_rows

LOAD_JOBS = {
    "ads": ingest.ads_csv_load,
    "experiment": ingest.experiment_csv_load,
    "survey": ingest.survey_csv_load,
}


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse_field(text: str, data_type: str):
    """Parse a CSV field as the given type, raising ValueError if it is invalid."""
    parsers = {
        "string": (".*", str),
        "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?",
            datetime.fromisoformat,
        ),
        "double": (r"[-+\d.eE]+|-?inf", float),
    }
    pattern, convert = parsers.get(data_type, (r"[-+\d]+", int))
    if not re.fullmatch(pattern, text, re.ASCII | re.DOTALL):
        raise ValueError(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type)
    if limit and not -limit <= int(text) < limit:
        raise ValueError(text)
    return convert(text)


def parse_record(raw_text: str, dataset: str) -> tuple:
    """Parse a raw CSV record into a (status, *values) tuple."""
    types = list(LAYOUTS[dataset].values())
    fields = next(csv.reader(io.StringIO(raw_text, newline="")), [])
    if len(fields) != len(types):
        return ("bad_shape", *[None] * len(types))
    values, parse_errors = [], set()
    for text, data_type in zip(fields, types):
        try:
            values.append(
                None if text in MISSING_TOKENS else parse_field(text, data_type)
            )
        except ValueError:
            parse_errors.add(
                {"date": "bad_date", "timestamp_ntz": "bad_time"}.get(data_type)
            )
    if parse_errors:
        return (max(parse_errors - {None}, default="bad_number"), *[None] * len(types))
    return ("ok", *values)


def data_records(folder: str, dataset: str) -> list[dict]:
    records = read_rows(folder, "export_records")
    return [
        record
        for record in records
        if record["dataset"] == dataset and record["record_no"]
    ]


@pytest.mark.parametrize("dataset", LOAD_JOBS)
def test_load_matches_stdlib_csv_reader(spark, folder, dataset):
    records = data_records(folder, dataset)
    expected = [
        (r["record_id"], *parse_record(r["raw_text"], dataset)) for r in records
    ]
    assert_rows(LOAD_JOBS[dataset](spark, folder), expected, tolerance=0)


@pytest.mark.parametrize("dataset", LOAD_JOBS)
def test_file_load_matches_record_parsing_and_is_idempotent(
    spark, odd_dir, tmp_path, dataset
):
    texts = [
        record["raw_text"]
        for record in data_records(odd_dir, dataset)
        if record["raw_text"]
    ]
    files = {
        "a+b (1).csv": ("\r\n", texts[:200]),
        "c.csv": ("\n", [*texts[200:], '"1,2"', "x"]),
    }
    (tmp_path / "in").mkdir()
    for name, (line_ending, records) in files.items():
        content = line_ending.join(["\ufeff" + ",".join(LAYOUTS[dataset]), *records])
        (tmp_path / "in" / name).write_bytes(content.encode())
    for _ in range(2):
        LOAD_JOBS[dataset](
            spark, f"{tmp_path}/in", f"{tmp_path}/out", input_format="csv"
        )

    parsed = [
        (n, text, parse_record(text, dataset))
        for n, (_, f) in files.items()
        for text in f
    ]
    valid_df = read_published(spark, f"{tmp_path}/out/{dataset}").drop("record_id")
    assert_rows(valid_df, [row[1:] for _, _, row in parsed if row[0] == "ok"])
    invalid_df = read_published(spark, f"{tmp_path}/out/{dataset}_quarantine").drop(
        "record_id"
    )
    expected_invalid = [
        (name, text, row[0]) for name, text, row in parsed if row[0] != "ok"
    ]
    assert_rows(invalid_df.drop("record_no"), expected_invalid)
    assert all(
        files[name][1][pos - 1] == text
        for name, pos, text, _ in collect_rows(invalid_df)
    )


def test_random_text_round_trips_through_quoting_and_parsing(spark):
    rng = random.Random(8)
    columns = {"first": "string", "second": "string", "third": "string"}
    rows = [
        [
            "".join(rng.choices('"",,\n\r \t\\#\'aї\ufeff', k=rng.randint(1, 6)))
            for _ in columns
        ]
        for _ in range(20_000)
    ]
    texts = [
        (csv_record(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])),)
        for row in rows
    ]
    parsed_df = parse_records(spark.createDataFrame(texts, "raw_text string"), columns)
    assert collect_rows(parsed_df) == [
        (*text, "ok", *row) for text, row in zip(texts, rows)
    ]


def test_strict_load_fails_on_invalid_date_before_publishing(spark, odd_dir, tmp_path):
    with pytest.raises(Exception, match="Unreadable date"):
        ingest.ads_csv_load(spark, odd_dir, tmp_path, strict=True)
    assert latest_commit(spark, f"{tmp_path}/ads") is None
    assert latest_commit(spark, f"{tmp_path}/ads_quarantine") is None


def test_strict_load_flags_non_date_errors_without_failing(spark, tmp_path):
    records = [
        ",".join(LAYOUTS["ads"]),
        "NA,a,1,1,1,1,1",
        "Total,7",
        "2021-01-01,a,x,1,1,1,1",
    ]
    (tmp_path / "ads.csv").write_text("\n".join(records))
    loaded_df = ingest.ads_csv_load(
        spark, str(tmp_path), input_format="csv", strict=True
    )
    assert_rows(loaded_df.select("status"), [("ok",), ("bad_shape",), ("bad_number",)])


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_columns_are_resolved_by_name(spark, tmp_path: Path, multiline):
    path = tmp_path / "test.csv"
    path.write_text(
        "Extra,TestGroup,UserId,timestamp,conversion\nx,a,7,2023-07-04 04:10:00.5,NA\n"
    )
    df = read_csv_table(spark, str(path), TABLES["ab_test_data"], multiline)
    assert collect_rows(df) == [
        (7, datetime(2023, 7, 4, 4, 10, 0, 500_000), "a", None, 0, None)
    ]
    with pytest.raises(SchemaError, match="no column ad_date"):
        read_csv_table(spark, str(path), TABLES["facebook_ads_data"], multiline)


@pytest.mark.parametrize(("gap", "is_split"), [(" ", True), ("\n", False)])
def test_large_file_is_split_unless_records_are_multiline(
    spark, tmp_path, gap, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    texts = [f'{number},"say ""hi"",{gap}then go"' for number in range(200)] + [
        "lone",
        '"1,2"',
    ]
    (tmp_path / "large.csv").write_bytes(
        "\r\n".join(["\ufeffid,note", *texts]).encode()
    )
    records_df = read_csv_records(session, str(tmp_path))
    assert_rows(
        records_df.filter("record_no > 0").select("raw_text"),
        [(text,) for text in texts],
    )
    assert (
        records_df.selectExpr("spark_partition_id()").distinct().count() > 1
    ) == is_split


def test_profile_counts_exclude_null_and_nan(spark, folder):
    expected = []
    for table in FILE_INPUTS:
        rows = read_rows(folder, table)
        for position, (column, data_type) in enumerate(TABLES[table].items(), start=1):
            values = [row[column] for row in rows if row[column] is not None]
            present = [
                value
                for value in values
                if data_type != "double" or not math.isnan(value)
            ]
            expected.append(
                (table, column, position, data_type, len(rows), len(present))
            )
    assert_rows(ingest.profile_columns(spark, folder), expected)


def test_audit_counts_and_quarantines_every_failing_row(spark, folder, tmp_path):
    audit_df = ingest.input_quality_audit(spark, folder, tmp_path)
    expected = []
    for table in AUDITED_TABLES:
        rows, seen, failures = read_rows(folder, table.name), set(), Counter()
        parent_keys = table.parent and {
            row[table.key] for row in read_rows(folder, table.parent)
        }
        for row in rows:
            day, amount, values = (
                row[table.date],
                row[table.amount],
                tuple(row.values()),
            )
            violations = {
                "missing_date": day is None,
                "missing_amount": amount is None,
                "negative_amount": amount is not None and amount < 0,
                "late": day is not None and (row["loaded_at"].date() - day).days > 1,
                "repeated": values in seen,
                "unmatched": table.parent and row[table.key] not in parent_keys,
            }
            failures.update(
                (*values, rule) for rule, violated in violations.items() if violated
            )
            seen.add(values)
        quarantine_df = read_published(spark, f"{tmp_path}/{table.name}_quarantine")
        assert_rows(
            quarantine_df, [(*failure, count) for failure, count in failures.items()]
        )
        rule_counts = Counter(failure[-1] for failure in failures.elements())
        expected += [
            (table.name, rule, len(rows), rule_counts[rule]) for rule in table.rules()
        ]
    assert len(expected) == 17
    assert_rows(audit_df, expected)
