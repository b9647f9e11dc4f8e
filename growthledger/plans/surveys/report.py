"""End-to-end developer survey report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
)

from growthledger.functions.numbers import finite_or_null, ratio, total
from growthledger.operators.frequencies import medians, modes, rollup_frequencies
from growthledger.operators.groups import count_distinct_ids
from growthledger.operators.ordering import with_running_totals
from growthledger.operators.profiling import all_present, profile, profile_entries
from growthledger.plans.surveys.compensation import best_paid, pay_by_segment
from growthledger.plans.surveys.experience import summary_by_experience
from growthledger.plans.surveys.responses import (
    PAY,
    QUESTIONS_TABLE,
    RESPONSES_TABLE,
    learns_online,
    uses_python,
    works_remotely,
)
from growthledger.session import run_concurrently
from growthledger.sources.csv_files import read_input
from growthledger.sources.published import publish_all
from growthledger.sources.scratch import materialize, output_or_scratch


def aggregate_responses(responses: DataFrame) -> DataFrame:
    """Pre-aggregate the counts needed for the summary metrics by remote work and experience."""
    return responses.groupBy(
        "remote_work", finite_or_null("work_exp").alias("value")
    ).agg(
        count("*").alias("frequency"),
        count_if(all_present(responses, responses.columns)).alias("complete"),
        count_if(uses_python()).alias("python"),
        count_if(learns_online()).alias("online"),
        profile_entries(responses).alias("profile"),
    )


def compute_summary_metrics(
    counts: DataFrame, ids: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return summary metrics in long format, with one row per tied mode, numbered by ``position``.

    All metrics except the respondent and question counts derive from :func:`aggregate_responses`.
    """
    work_exp = rollup_frequencies(counts.filter("value IS NOT NULL"), by=[])
    totals = counts.agg(
        total("complete").alias("complete_rows"),
        expr(
            "sum(value * frequency) / sum(nvl2(value, frequency, NULL)) AS work_exp_mean"
        ),
        count_distinct("remote_work").alias("remote_categories"),
        total("frequency", works_remotely()).alias("remote_rows"),
        total("python").alias("python"),
        total("online").alias("online_learners"),
    )
    metrics = totals.select(
        "*",
        count_distinct_ids(ids, "response_id", [], "ids").scalar().alias("respondents"),
        questions.select(count("*")).scalar().alias("questions"),
        medians(work_exp).scalar().alias("work_exp_median"),
        lit(1).alias("position"),
    ).withColumn("python_percent", ratio(100 * col("python"), "respondents"))
    scalar_rows = metrics.drop("python").unpivot("position", None, "metric", "value")
    mode_rows = with_running_totals(
        modes(work_exp).withColumn("place", lit(1)), ["mode"], ["place"]
    )
    return scalar_rows.select("metric", "position", "value").unionByName(
        mode_rows.selectExpr(
            "'work_exp_mode' AS metric",
            "int(running_place) AS position",
            "mode AS value",
        )
    )


def survey_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str = "parquet",
    csv_options: Mapping | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the column profiles, experience and pay tables, and return the summary metrics.

    The responses, which are mostly text by size, are scanned twice: once to aggregate counts and
    once to project the few columns needed for exact medians.
    """
    responses = read_input(spark, data_dir, RESPONSES_TABLE, input_format, csv_options)
    questions = read_input(spark, data_dir, QUESTIONS_TABLE, input_format, csv_options)
    projected = responses.select(
        "response_id",
        "work_exp",
        PAY,
        "country",
        "ed_level",
        uses_python().alias("uses_python"),
    )
    counts, projected = run_concurrently(
        spark, materialize, [aggregate_responses(responses), projected]
    )

    def build_response_profile() -> DataFrame:
        partial_profiles = profile(responses.limit(0)).union(
            counts.select(inline("profile"))
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("row_count", "non_missing"))
        return partial_profiles.groupBy("column_name", "position", "data_type").agg(
            *agg_exprs
        )

    builders = {
        "survey_report": lambda: compute_summary_metrics(counts, projected, questions),
        "summary_by_experience": lambda: summary_by_experience(projected),
        "pay_by_segment": lambda: pay_by_segment(projected),
        "top_earners": lambda: best_paid(projected),
        "response_profile": build_response_profile,
        "question_profile": lambda: profile(questions),
    }
    return publish_all(spark, output_or_scratch(spark, output_dir), builders, database)[
        "survey_report"
    ]
