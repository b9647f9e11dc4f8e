"""Test CSV headers, bad records and type inference on synthetic, often deliberately malformed files."""

import csv
import io
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, count_distinct

from growthledger.plans import ad_export, ingest
from growthledger.sources.csv_fields import INFERRED_TYPES, MISSING_TOKENS, split_fields
from growthledger.sources.csv_files import (
    BadRecordError,
    read_csv_records,
    read_csv_table,
)
from growthledger.sources.published import read_published
from growthledger.sources.tables import SchemaError
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_rows
from tests.test_ingest import parse_field

HEADER = (
    "ad_date,campaign_name,total_spend,total_impressions,total_clicks,total_value,romi"
)
SWAPPED_HEADER = (
    "ad_date,campaign_name,TotalValue,total_impressions,total_clicks,total_spend,romi"
)


def write_files(data_dir, **files: list[str]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, records in files.items():
        (data_dir / f"{name}.csv").write_bytes("\n".join(records).encode())
    return str(data_dir)


def test_split_fields_returns_null_for_malformed_quoting(spark):
    cases = {
        'a"b,c': None,
        '"a': None,
        '"a"b': None,
        "a\nb": None,
        "": [""],
        '"",': ["", ""],
    }
    cases['"' + 'x""' * 100_000 + '"'] = ['x"' * 100_000]
    records_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(collect_rows(records_df.select("text", split_fields(col("text")))))
        == cases
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    record = "2021-01-01,a,10,1,1,99,1"
    data_dir = write_files(
        tmp_path, a=[HEADER, record], b=[SWAPPED_HEADER, record], c=[HEADER], d=[]
    )
    loaded_df = ingest.ads_csv_load(spark, data_dir, input_format="csv")
    assert_rows(
        loaded_df.select("record_id", "total_spend", "total_value"),
        [(1, 10, 99), (3, 99, 10)],
    )


def test_missing_header_raises_schema_error(spark, tmp_path):
    data_dir = write_files(tmp_path / "in", a=[HEADER], b=["2021-01-01,a,10,1,1,99,1"])
    with pytest.raises(SchemaError, match="b.csv has no column ad_date"):
        ingest.ads_csv_load(spark, data_dir, tmp_path / "out", input_format="csv")
    assert not (tmp_path / "out").exists()


def test_report_fails_on_bad_record_unless_quarantine_is_enabled(spark, tmp_path):
    records = [
        "2021-01-01,a,5,1,1,9,2",
        "2021-01-01,a,100.5,1,1,9,4",
        "2021-01-01,a,,b,1,1,900,1",
    ]
    data_dir = write_files(tmp_path, facebook_ads_data=[HEADER, *records])
    output_dir = tmp_path / "out"

    def run_campaign_report(**options):
        report_df = ad_export.ad_spend_exploration(
            spark, data_dir, output_dir, 2021, "csv", options
        )
        return report_df.filter("grain = 'campaign'").drop("grain")

    with pytest.raises(
        BadRecordError, match="Record 2 of facebook_ads_data.csv has a bad number"
    ):
        run_campaign_report()
    assert not output_dir.exists()
    lenient_df = run_campaign_report(
        quarantine=f"{output_dir}/bad", types={"total_spend": "double"}
    )
    assert_rows(lenient_df, [("a", 105.5, 3.0)])
    quarantined_df = read_published(spark, f"{output_dir}/bad/facebook_ads_data")
    assert_rows(
        quarantined_df, [(3, "facebook_ads_data.csv", 3, records[2], "bad_shape")]
    )


def test_undeclared_columns_can_be_preserved(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        a=["Id,Unit price,status", "1,2.5,new"],
        b=["seen,id", "2021-03-01,2", "NA,3"],
    )
    df = read_csv_table(spark, data_dir, {"id": "int"}, other_columns=True)
    assert df.columns == ["id", "Unit_price", "seen", "status_"]
    expected = [
        (1, 2.5, None, "new"),
        (2, None, date(2021, 3, 1), None),
        (3, None, None, None),
    ]
    assert_rows(df, expected)


def test_only_multiline_files_are_read_unsplit_and_record_ids_are_stable(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    files = {
        name: [
            "id,note",
            *(f'{n},"say ""hi"",{separator}go"' for n in range(200)),
            "lone",
            '"1,2"',
        ]
        for name, separator in {"broken": "\n", "plain": " "}.items()
    }
    records_df = read_csv_records(session, write_files(tmp_path, **files))
    expected = [
        (f"{name}.csv", *entry)
        for name, records in files.items()
        for entry in enumerate(records)
    ]
    assert_rows(
        records_df, [(record_id, *record) for record_id, record in enumerate(expected)]
    )
    staged_df = session.read.schema("_file string, _split long").parquet(
        *records_df.inputFiles()
    )
    split_counts = dict(
        collect_rows(staged_df.groupBy("_file").agg(count_distinct("_split")))
    )
    assert split_counts["broken.csv"] == 1 < split_counts["plain.csv"]


def fits(text: str, data_type: str) -> bool:
    try:
        parse_field(text, data_type)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_inferred_types_match_brute_force_parsing(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    headers = {}
    values_by_column = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "export_records"),
        key=lambda x: (x["record_no"], x["record_id"]),
    ):
        text = (
            row["raw_text"] if row["record_no"] else row["raw_text"].removeprefix("﻿")
        )
        fields = next(csv.reader(io.StringIO(text, newline="")), [""])
        file_key = row["dataset"], row["file_name"]
        if row["record_no"] == 0:
            headers.setdefault(file_key, fields)
        elif len(fields) == len(headers.get(file_key, ())):
            for name, field in zip(headers[file_key], fields):
                values_by_column[row["dataset"], name] += [field] * (
                    field not in MISSING_TOKENS
                )
    expected = []
    for column, values in values_by_column.items():
        match_counts = {
            dtype: sum(fits(text, dtype) for text in values) for dtype in INFERRED_TYPES
        }
        best_type = max(match_counts, key=match_counts.get)
        if values and 100 * match_counts[best_type] >= 95 * len(values):
            expected.append(
                (*column, best_type, len(values), len(values) - match_counts[best_type])
            )
        else:
            expected.append((*column, "string", len(values), 0))
    assert_rows(ingest.inferred_csv_load(spark, data_dir), expected)


def test_inferred_csv_load_infers_schema_profiles_data_and_is_idempotent(
    spark, tmp_path
):
    valid_records = [f'{n},2021-01-{n + 1:02},"a,b",ignored' for n in range(18)]
    data_dir = write_files(
        tmp_path / "sales",
        a=["﻿n,day,N.`x`,n", *valid_records, "oops,2021-02-01,c,d", "1,2"],
        b=["blank,n", "NA,18"],
    )
    for _ in range(2):
        columns_df = ingest.inferred_csv_load(
            spark, data_dir, tmp_path / "out", input_format="csv"
        )
    expected = [
        ("n", "bigint", 20, 1),
        ("day", "date", 19, 0),
        ("N.`x`", "string", 19, 0),
    ]
    assert_rows(columns_df.drop("dataset"), [*expected, ("blank", "string", 0, 0)])

    def read_output(name: str):
        return read_published(spark, f"{tmp_path}/out/datasets/sales/{name}")

    assert_rows(read_output("rows").select("n"), [(n,) for n in range(19)])
    expected_errors = [("a.csv", 19, "bad_number"), ("a.csv", 20, "bad_shape")]
    assert_rows(
        read_output("quarantine").select("file_name", "record_no", "reason"),
        expected_errors,
    )
    assert_rows(read_output("complete_rows"), [(0,)])
    assert_rows(
        read_output("correlations").filter("column_a < column_b"),
        [("day", "n", 18, 1.0)],
    )
