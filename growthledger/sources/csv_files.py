"""Readers for RFC 4180 CSV exports, where each file's header defines its column order."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    nvl2,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    to_csv,
    transform,
    when,
)

from growthledger.operators.groups import join_group_stats
from growthledger.sources.csv_fields import infer_types, parse_records, split_fields
from growthledger.sources.published import publish
from growthledger.sources.schemas import TABLES
from growthledger.sources.scratch import materialize
from growthledger.sources.tables import SchemaError, check_tables, read_table

# Columns that an export may omit, with their default values. For example, a file covering a single
# experiment does not need an experiment ID.
OPTIONAL_COLUMNS = {
    "experiment_id": 0,
    "segment": None,
    "answer_kind": None,
    "is_required": None,
}
RECORD = ("record_id", "file_name", "record_no", "raw_text")

_QUOTING = {"quote": '"', "escape": '"'}
_log = logging.getLogger(__name__)


class BadRecordError(ValueError):
    """Raised when a record is malformed or has an unparseable field and no quarantine is set."""


def read_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    input_format: str,
    csv_options: Mapping | None = None,
) -> DataFrame:
    """Read a declared table from ``<table>.parquet`` or ``<table>.csv`` and validate its schema.

    ``csv_options`` are passed to :func:`read_csv_table`. The table name is appended to the
    ``quarantine`` path, and ``types`` overrides declared types, e.g. ``{"total_spend": "double"}``.
    """
    if input_format == "parquet":
        check_tables(spark, data_dir, [table])
        return read_table(spark, data_dir, table)
    if input_format != "csv":
        raise ValueError(
            f"input_format must be 'parquet' or 'csv', not {input_format!r}"
        )
    options = dict(csv_options or {})
    type_overrides = options.pop("types", {})
    if options.get("quarantine"):
        options["quarantine"] = f"{options['quarantine']}/{table}"
    columns = {
        name: type_overrides.get(name, data_type)
        for name, data_type in TABLES[table].items()
    }
    return read_csv_table(spark, f"{data_dir}/{table}.csv", columns, **options)


def read_csv_table(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    multiline: bool | None = None,
    other_columns: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Parse a CSV file or folder into the declared ``columns``, materialized in scratch space.

    Headers are matched per file, as in :func:`with_declared_layout`. With ``other_columns``,
    undeclared columns are also kept, with inferred types. A malformed or unparseable record raises
    :class:`BadRecordError` unless ``quarantine`` gives a location to publish bad records to.
    """
    records = read_csv_records(spark, path, multiline)
    headers = file_headers(records, ["file_name"])
    extra_types = {}
    if other_columns:
        cells = explode_fields(records, headers).withColumn(
            "plain", _normalize_header(col("column_name"))
        )
        undeclared_df = cells.filter(
            ~col("plain").isin([_normalize_header(lit(name)) for name in columns])
        )
        inferred_df = infer_types(undeclared_df, ["column_name"]).select(
            "column_name", "data_type"
        )
        extra_types = dict(sorted(inferred_df.collect()))
    schema = {
        **columns,
        **dict(zip(column_names(extra_types, taken=columns), extra_types.values())),
    }
    mapped_df = with_declared_layout(records, headers, list(columns), list(extra_types))
    parsed_df = parse_records(mapped_df.withColumn("places", col("_places")), schema)
    defaults = {
        name: nvl2(
            col("places")[i], name, lit(OPTIONAL_COLUMNS[name]).cast(columns[name])
        )
        for i, name in enumerate(columns)
        if name in OPTIONAL_COLUMNS
    }
    parsed_df = materialize(
        clear_valid_raw_text(parsed_df.withColumns(defaults).drop("places"))
    )
    invalid_df = bad_records(parsed_df)
    if quarantine:
        if count := publish(invalid_df, quarantine).count():
            _log.warning("Set %d records of %s aside in %s", count, path, quarantine)
    elif bad_row := invalid_df.orderBy("record_id").first():
        position = f"Record {bad_row.record_no} of {bad_row.file_name}"
        raise BadRecordError(
            f"{position} has a {bad_row.reason.replace('_', ' ')}: {bad_row.raw_text}"
        )
    return parsed_df.filter("status = 'ok'").select(*schema)


def read_csv_records(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read raw CSV records as ``record_id``, ``file_name``, ``record_no`` and ``raw_text``.

    Each file's header is record 0, and IDs are sequential across files in file name order. Both
    are independent of the input splits.

    A file with line breaks inside fields is not splittable and must be read by a single task; other
    files are split across tasks. ``multiline`` sets the mode for all files. If it is omitted, an
    extra scan detects multiline files by looking for lines with unbalanced quotes.
    """
    if multiline is None:
        quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
        unbalanced_lines = spark.read.text(path).filter(quote_count % 2 == 1)
        multiline_files = (
            unbalanced_lines.select("_metadata.file_name").distinct().collect()
        )
        is_multiline = col("_file").isin([row.file_name for row in multiline_files])
        raw_df = _scan_csv(spark, path, False).filter(~is_multiline)
        raw_df = raw_df.union(_scan_csv(spark, path, True).filter(is_multiline))
    else:
        raw_df = _scan_csv(spark, path, multiline)
    raw_df = materialize(raw_df.withColumn("_seen", monotonically_increasing_id()))

    splits = raw_df.groupBy("_file", "_split").agg(
        F.min("_seen").alias("_first"), F.count("*").alias("_records")
    )
    split_window = Window.orderBy("_file", "_split")
    offsets = {
        name: F.sum("_records").over(window) - col("_records") - col("_first")
        for name, window in {
            "_id": split_window,
            "_no": split_window.partitionBy("_file"),
        }.items()
    }
    return raw_df.join(
        materialize(splits.withColumns(offsets)), ["_file", "_split"]
    ).selectExpr(
        "_id + _seen AS record_id",
        "url_decode(replace(_file, '+', '%2B')) AS file_name",
        "_no + _seen AS record_no",
        "raw_text",
    )


def file_headers(records: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return each file's ``file_keys`` and ``header``, an array of names or null if malformed."""
    header_text = regexp_replace(min_by("raw_text", "record_id"), r"\A﻿", "")
    headers = (
        records.filter("record_no = 0")
        .groupBy(*file_keys)
        .agg(header_text.alias("header"))
    )
    return materialize(headers.withColumn("header", split_fields(col("header"))))


def explode_fields(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Explode well-formed records into one row per field: file keys, ``column_name`` and ``text``.

    If a header has duplicate names, only the first occurrence is used.
    """
    file_keys = headers.columns[:-1]
    deduped_header = expr(
        "transform(header, (name, at) -> IF(array_position(header, name) > at, name, NULL))"
    )
    joined_df = join_group_stats(
        records.filter("record_no > 0"),
        headers.withColumn("header", deduped_header),
        file_keys,
    )
    cells = when(array_size("fields") == size("header"), arrays_zip("header", "fields"))
    return (
        joined_df.withColumn("fields", split_fields(col("raw_text")))
        .select(*file_keys, inline(cells).alias("column_name", "text"))
        .filter("column_name IS NOT NULL")
    )


def with_layout(records: DataFrame, headers: DataFrame, names: Column) -> DataFrame:
    """Return data records with the header positions of ``names``, for :func:`.parse_records`."""
    file_keys = headers.columns[:-1]
    positions = transform(
        names, lambda name: nullifzero(array_position("header", name)).cast("int") - 1
    )
    layouts = headers.select(
        *file_keys, array_size("header").alias("_width"), positions.alias("_places")
    )
    return join_group_stats(records.filter("record_no > 0"), layouts, file_keys, "left")


def with_declared_layout(
    records: DataFrame,
    headers: DataFrame,
    declared_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`with_layout`, raising ``SchemaError`` if a header lacks a required column.

    Matching ignores case, underscores and column order, so ``ResponseId`` matches ``response_id``.
    """
    required = lit([name for name in declared_cols if name not in OPTIONAL_COLUMNS])
    normalized_df = headers.withColumn("header", transform("header", _normalize_header))
    missing = F.filter(
        required,
        lambda x: ~array_contains("header", _normalize_header(x)).eqNullSafe(True),
    )
    if violation := normalized_df.select("file_name", explode(missing)).first():
        raise SchemaError(f"{violation[0]} has no column {violation[1]}")
    return with_layout(
        records,
        normalized_df,
        transform(lit([*declared_cols, *extra_cols]), _normalize_header),
    )


def clear_valid_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``raw_text`` to null for valid records, since only quarantined records need it."""
    return parsed_df.withColumn("raw_text", expr("IF(status = 'ok', NULL, raw_text)"))


def bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that failed to parse, with their position, raw text and ``reason``."""
    return parsed_df.filter("status != 'ok'").selectExpr(*RECORD, "status AS reason")


def column_names(raw_names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Sanitize header names to word characters and make them unique, ignoring case."""
    used_names = {name.lower() for name in (*taken, *RECORD, "status", "places")}
    names = []
    for raw_name in raw_names:
        name = re.sub(r"\W+", "_", raw_name).strip("_") or "column"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def _scan_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    # Declare a single field so that Spark exposes the raw text in the corrupt record column.
    # Records that really have one field parse successfully and are serialized back to CSV.
    records = spark.read.options(**_QUOTING, columnNameOfCorruptRecord="misfit").csv(
        path, "lone_field string, misfit string", multiLine=multiline
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return records.select(
        col("_metadata.file_name").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        coalesce(
            "misfit", to_csv(struct("lone_field"), _QUOTING | no_trim_options)
        ).alias("raw_text"),
    )


def _normalize_header(heading: Column) -> Column:
    return lower(replace(heading, lit("_")))
