"""Shared constants, reader and column expressions for survey analyses.

Rows are not deduplicated. Answers are compared exactly unless a pattern match is specified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from growthledger.functions.text import contains_pattern
from growthledger.sources.tables import read_table

RESPONSES_TABLE = "survey_results_public"
QUESTIONS_TABLE = "survey_results_schema"
PAY = "converted_comp_yearly"
# Delimiter between the selected options in a multiple-choice answer.
OPTION_SEPARATOR = ";"


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey responses table from ``data_dir``."""
    return read_table(spark, data_dir, RESPONSES_TABLE)


def uses_python() -> Column:
    """Return whether any listed language contains "python", or null if unanswered."""
    return contains_pattern("language_have_worked_with", "python")


def learns_online() -> Column:
    """Return whether any listed learning method contains "online", or null if unanswered."""
    return contains_pattern("learn_code_online", "online")


def works_remotely() -> Column:
    """Return whether the respondent is fully remote, or null if unanswered."""
    return col("remote_work") == "Remote"


def with_remote_flag(responses: DataFrame) -> DataFrame:
    """Drop rows with a null ``remote_work`` and add :func:`works_remotely` as ``is_remote``."""
    return responses.filter("remote_work IS NOT NULL").withColumn(
        "is_remote", works_remotely()
    )
