import pytest
from pyspark.sql import DataFrame

from growthledger.session import configured


@pytest.fixture
def corpus_dir(tmp_path):
    """Provide a function that writes a table to a temporary directory and returns the directory."""

    def write_table(df: DataFrame, table: str = "documents") -> str:
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
        return str(tmp_path)

    return write_table


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans on large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with configured(spark, settings):
        yield
