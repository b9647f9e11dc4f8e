"""Summary statistics and distributions for respondents' years of work experience."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from growthledger.functions.numbers import finite_or_null
from growthledger.operators.distributions import auto_histogram, density
from growthledger.operators.frequencies import central_tendency, describe, value_counts
from growthledger.plans.surveys.responses import PAY, read_responses, with_remote_flag


def summary_by_experience(
    responses: DataFrame, measures: Sequence[str] = ("response_id", PAY)
) -> DataFrame:
    """Compute count, stddev, median, min and max of each measure per finite ``work_exp``."""
    projected = responses.select(
        finite_or_null("work_exp").alias("work_exp"), *measures
    )
    stacked = projected.filter("work_exp IS NOT NULL").unpivot(
        "work_exp", None, "measure", "amount"
    )
    return describe(stacked, "amount", ["work_exp", "measure"]).select(
        "work_exp", "measure", "n", "std", "median", "min_value", "max_value"
    )


def work_exp_grouped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, stddev, median, min and max of response ID and pay by years of experience."""
    return summary_by_experience(read_responses(spark, data_dir))


def work_exp_central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and all modes of work experience per country."""
    responses = read_responses(spark, data_dir).filter("country IS NOT NULL")
    return central_tendency(value_counts(responses, "work_exp", ["country"]))


def typical_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and all modes of work experience across all responses."""
    return central_tendency(value_counts(read_responses(spark, data_dir), "work_exp"))


def mean_experience_by_workplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean years of experience per ``remote_work`` category."""
    grouped = read_responses(spark, data_dir).groupBy("remote_work")
    return grouped.agg(avg(finite_or_null("work_exp")).alias("mean_work_exp"))


def experience_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and median of work experience per education level."""
    responses = read_responses(spark, data_dir).filter("ed_level IS NOT NULL")
    return describe(responses, "work_exp", ["ed_level"])


def experience_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build work experience histograms for remote and non-remote workers, binned per group."""
    return auto_histogram(_experience_by_remoteness(spark, data_dir))


def experience_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of work experience for remote and non-remote workers."""
    return density(_experience_by_remoteness(spark, data_dir))


def _experience_by_remoteness(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(
        with_remote_flag(read_responses(spark, data_dir)), "work_exp", ["is_remote"]
    )
