"""Load and profile CSV exports using schema inference."""

from collections import defaultdict
from collections.abc import Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from growthledger.operators.correlation import correlation_matrix
from growthledger.operators.profiling import all_present
from growthledger.plans.ingest.exports import read_records
from growthledger.session import run_concurrently
from growthledger.sources.csv_fields import infer_types, parse_records
from growthledger.sources.csv_files import (
    bad_records,
    column_names,
    file_headers,
    explode_fields,
    with_layout,
    clear_valid_raw_text,
)
from growthledger.sources.published import publish, publish_all
from growthledger.sources.scratch import cached, output_or_scratch

_CORRELATIONS_SCHEMA = "column_a string, column_b string, n bigint, r double"


def inferred_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str = "parquet",
    multiline: bool | None = None,
) -> DataFrame:
    """Load exports, taking column names from file headers and inferring types from the values.

    Returns each dataset's columns with their ``data_type`` and counts of ``non_missing`` and
    ``unreadable`` values. For ``csv``, ``data_dir`` holds the files and its name is the dataset name.

    Publishes four tables under ``datasets/<name>``: the typed ``rows``, a ``quarantine`` of malformed
    and unparseable records, the ``complete_rows`` count, and ``correlations`` between all numeric,
    date and timestamp columns. Reruns overwrite these tables.
    """
    records = read_records(
        spark, data_dir, input_format, PurePosixPath(data_dir).name, multiline
    )
    headers = file_headers(records, ["dataset", "file_name"])
    output_dir = output_or_scratch(spark, output_dir)
    inferred_types = infer_types(
        explode_fields(records, headers), ["dataset", "column_name"]
    )
    inferred_types = publish(inferred_types, f"{output_dir}/inferred_csv_load")

    types_by_dataset = defaultdict(dict)
    for column in sorted(inferred_types.collect()):
        types_by_dataset[column.dataset][column.column_name] = column.data_type
    datasets = sorted(
        row.dataset for row in records.select("dataset").distinct().collect()
    )
    dataset_dirs = dict(zip(datasets, column_names(datasets)))

    def load(dataset: str) -> None:
        dataset_records = records.filter(col("dataset") == dataset)
        _load_dataset(
            dataset_records,
            headers,
            types_by_dataset[dataset],
            f"{output_dir}/datasets/{dataset_dirs[dataset]}",
        )

    run_concurrently(spark, load, datasets)
    return inferred_types


def _load_dataset(
    records: DataFrame,
    headers: DataFrame,
    column_types: Mapping[str, str],
    output_path: str,
) -> None:
    spark = records.sparkSession
    schema = dict(zip(column_names(column_types), column_types.values()))
    aligned = with_layout(
        records, headers, lit(list(column_types)).cast("array<string>")
    )
    with cached(
        clear_valid_raw_text(parse_records(aligned.drop("dataset"), schema))
    ) as parsed:
        publish(bad_records(parsed), f"{output_path}/quarantine")
        valid_rows = publish(
            parsed.filter("status = 'ok'").select("record_id", *schema),
            f"{output_path}/rows",
        )

    def compute_correlations() -> DataFrame:
        if measure_columns := [
            name for name, data_type in schema.items() if data_type != "string"
        ]:
            return correlation_matrix(valid_rows, measure_columns)
        return spark.createDataFrame([], _CORRELATIONS_SCHEMA)

    complete_row_count = valid_rows.select(
        count_if(all_present(valid_rows, schema)).alias("complete_rows")
    )
    publish_all(
        spark,
        output_path,
        {
            "complete_rows": lambda: complete_row_count,
            "correlations": compute_correlations,
        },
    )
