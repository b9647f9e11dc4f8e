"""End-to-end A/B test report for all experiments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from growthledger.operators.distributions import auto_histogram, density
from growthledger.operators.hypothesis import ALPHA
from growthledger.operators.profiling import profile
from growthledger.plans.experiments.charts import (
    build_contingency_table,
    compute_arm_intervals,
)
from growthledger.plans.experiments.observations import (
    ARMS,
    TABLE,
    filter_arms,
    filter_experiment_rows,
    count_outcomes,
    outcome_frequencies,
)
from growthledger.plans.experiments.significance import run_conversion_tests
from growthledger.plans.experiments.summaries import (
    summarize_experiment_periods,
    summarize_arms,
)
from growthledger.sources.csv_files import read_input
from growthledger.sources.published import publish_all
from growthledger.sources.scratch import materialize, output_or_scratch


def experiment_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arms: Sequence[str] = ARMS,
    alpha: float = ALPHA,
    input_format: str = "parquet",
    csv_options: Mapping | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish experiment summaries, tests and chart data; return the results of the three tests.

    ``arms`` holds the control and treatment labels. Counts by arm and outcome are materialized
    once and reused for the significance tests and all charts.
    """
    input_df = read_input(spark, data_dir, TABLE, input_format, csv_options)
    observations = filter_experiment_rows(input_df)
    outcome_counts = materialize(count_outcomes(observations))
    arm_frequencies = outcome_frequencies(filter_arms(outcome_counts, arms))
    table_builders = {
        "experiment_report": lambda: run_conversion_tests(outcome_counts, arms, alpha),
        "arm_intervals": lambda: compute_arm_intervals(outcome_counts),
        "arm_histograms": lambda: auto_histogram(arm_frequencies),
        "arm_densities": lambda: density(arm_frequencies),
        "contingency_tables": lambda: build_contingency_table(outcome_counts),
        "arm_summary": lambda: summarize_arms(observations),
        "experiment_periods": lambda: summarize_experiment_periods(observations),
        "observation_profile": lambda: profile(input_df),
    }
    published = publish_all(
        spark, output_or_scratch(spark, output_dir), table_builders, database
    )
    return published["experiment_report"]
