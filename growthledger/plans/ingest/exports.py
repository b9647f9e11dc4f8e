"""Load CSV exports into typed tables and quarantine invalid records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, regexp_replace

from growthledger.operators.ordering import top_k
from growthledger.sources.csv_fields import parse_records
from growthledger.sources.csv_files import (
    RECORD,
    bad_records,
    file_headers,
    read_csv_records,
    with_declared_layout,
    clear_valid_raw_text,
)
from growthledger.sources.published import publish
from growthledger.sources.schemas import TABLES
from growthledger.sources.scratch import cached, output_or_scratch
from growthledger.sources.tables import read_table

# Schema of each export type, with columns in file order.
LAYOUTS: Mapping[str, Mapping[str, str]] = {
    "ads": {**TABLES["facebook_ads_data"], "ad_date": "date"},
    "experiment": TABLES["ab_test_data"],
    "survey": TABLES["survey_results_public"],
}


def read_records(
    spark: SparkSession,
    data_dir: str,
    input_format: str,
    dataset: str,
    multiline: bool | None,
) -> DataFrame:
    """Read raw records, including header rows.

    For ``parquet``, read the ``export_records`` table in ``data_dir``. For ``csv``, read the files
    in ``data_dir`` and assign them all to ``dataset``.
    """
    if input_format == "csv":
        return read_csv_records(spark, str(data_dir), multiline).withColumn(
            "dataset", lit(dataset)
        )
    if input_format != "parquet":
        raise ValueError(
            f"input_format must be 'parquet' or 'csv', not {input_format!r}"
        )
    return read_table(spark, data_dir, "export_records")


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    output_dir: str | None,
    input_format: str,
    multiline: bool | None,
    strict: bool = False,
) -> DataFrame:
    """Publish valid records to ``<dataset>`` and invalid records to ``<dataset>_quarantine``.

    Returns every record's ID, status and values. Both tables are overwritten, so reruns are
    idempotent. CSV columns are matched by header name. The load fails before publishing anything
    if a header is missing a column, or if ``strict`` is set and a date or timestamp fails to parse.
    """
    schema = LAYOUTS[dataset]
    records = read_records(spark, data_dir, input_format, dataset, multiline)
    records = records.filter(col("dataset") == dataset).select(*RECORD)
    if input_format == "csv":
        records = with_declared_layout(
            records, file_headers(records, ["file_name"]), list(schema)
        )
    output_path = f"{output_or_scratch(spark, output_dir)}/{dataset}"
    parsed = parse_records(records.filter("record_no > 0"), schema, strict)
    with cached(clear_valid_raw_text(parsed)) as parsed:
        quarantine = publish(bad_records(parsed), f"{output_path}_quarantine")
        table = publish(
            parsed.filter("status = 'ok'").select("record_id", *schema), output_path
        )
    loaded = table.select("record_id", lit("ok").alias("status"), *schema)
    rejected = quarantine.selectExpr("record_id", "reason AS status")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def ads_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str = "parquet",
    strict: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Load the ads export, parsing dates and converting missing-value tokens to null."""
    return load_dataset(
        spark, data_dir, "ads", output_dir, input_format, multiline, strict
    )


def experiment_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str = "parquet",
    strict: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Load the experiment export, parsing timestamps without time zone conversion."""
    return load_dataset(
        spark, data_dir, "experiment", output_dir, input_format, multiline, strict
    )


def survey_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str = "parquet",
    multiline: bool | None = None,
) -> DataFrame:
    """Load the survey export, whose free-text fields may contain commas, quotes and line breaks."""
    return load_dataset(spark, data_dir, "survey", output_dir, input_format, multiline)


def export_preview(spark: SparkSession, data_dir: str, per_file: int = 5) -> DataFrame:
    """Preview each export file's header, data record count and first ``per_file`` raw records."""
    records = read_table(spark, data_dir, "export_records")
    data_records = records.filter("record_no > 0")
    record_counts = data_records.groupBy("file_name").agg(
        count("*").alias("data_records")
    )
    header = regexp_replace(min_by("raw_text", "record_id"), r"\A\ufeff", "")
    headers = (
        records.filter("record_no = 0").groupBy("file_name").agg(header.alias("header"))
    )
    return (
        top_k(data_records, per_file, ["record_no", "record_id"], ["file_name"])
        .join(record_counts, "file_name")
        .join(headers, "file_name", "left")
        .select("file_name", "position", "header", "raw_text", "data_records")
    )
