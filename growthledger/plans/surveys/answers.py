"""Response completeness, answer frequencies and association tests between questions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    split,
    trim,
)

from growthledger.functions.numbers import ratio
from growthledger.operators.groups import join_group_stats, count_distinct_ids
from growthledger.operators.hypothesis import (
    ALPHA,
    cell_counts,
    chi_square_test,
    contingency_table,
    is_significant,
)
from growthledger.operators.profiling import all_present
from growthledger.plans.surveys.responses import (
    OPTION_SEPARATOR,
    QUESTIONS_TABLE,
    learns_online,
    read_responses,
    uses_python,
)
from growthledger.sources.tables import read_table

_MULTIPLE_CHOICE = ("language_have_worked_with", "learn_code_online")
_SINGLE_CHOICE = ("country", "ed_level", "remote_work")


def respondent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct respondents."""
    return count_distinct_ids(
        read_responses(spark, data_dir), "response_id", [], "respondents"
    )


def complete_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete responses per country, for all questions and for required questions only.

    The questions table defines which are required. Questions with no response column are ignored.
    """
    responses = read_responses(spark, data_dir)
    questions = read_table(spark, data_dir, QUESTIONS_TABLE).filter(
        col("qname").isin(responses.columns)
    )
    # Question names are unique, so this collects at most one row per response column.
    required_cols = [
        row.qname for row in questions.filter("is_required").select("qname").collect()
    ]
    return responses.groupBy("country").agg(
        count("*").alias("responses"),
        count_if(all_present(responses, responses.columns)).alias("complete_all"),
        count_if(all_present(responses, required_cols)).alias("complete_required"),
    )


def fully_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses with no missing values, for complete-case analysis."""
    responses = read_responses(spark, data_dir)
    return responses.filter(all_present(responses, responses.columns))


def answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return respondent count and percentage per answer on remote work, languages and learning.

    Multiple-choice answers are split into options, which are matched exactly. Duplicate answers
    from the same respondent count once. Percentages are relative to all respondents.
    """
    responses = read_responses(spark, data_dir).filter("response_id IS NOT NULL")
    options = responses.select(
        "response_id",
        array("remote_work").alias("remote_work"),
        *(
            split(question, OPTION_SEPARATOR).alias(question)
            for question in _MULTIPLE_CHOICE
        ),
    ).unpivot("response_id", None, "question", "options")
    exploded = options.withColumn("option", explode("options"))
    answers = exploded.withColumn("answer", trim("option")).filter("answer != ''")
    counts = count_distinct_ids(
        answers, "response_id", ["question", "answer"], "respondents"
    )
    total_respondents = count_distinct_ids(
        responses, "response_id", [], "respondents"
    ).scalar()
    return counts.withColumn(
        "percent", ratio(100 * col("respondents"), total_respondents)
    )


def remote_work_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct ``remote_work`` values. High cardinality indicates inconsistent spelling."""
    return read_responses(spark, data_dir).agg(
        count_distinct("remote_work").alias("categories")
    )


def python_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that list Python as a percentage of each country's respondents.

    The denominator includes respondents who skipped the question.
    """
    percent = ratio(100 * count_if(uses_python()), count_distinct("response_id"))
    return (
        read_responses(spark, data_dir)
        .groupBy("country")
        .agg(percent.alias("python_percent"))
    )


def online_learner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses that list an online learning method, per education level."""
    grouped = read_responses(spark, data_dir).groupBy("ed_level")
    return grouped.agg(count_if(learns_online()).alias("online_learners"))


def online_learning_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct learning answers with their ``is_online`` flag, to audit the pattern match."""
    grouped = read_responses(spark, data_dir).groupBy("learn_code_online")
    return grouped.agg(count("*").alias("responses")).withColumn(
        "is_online", learns_online()
    )


def responses_with_python_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses with a ``uses_python`` column for downstream analysis."""
    return read_responses(spark, data_dir).withColumn("uses_python", uses_python())


def remote_work_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contingency table of education by remote work for each country.

    Includes zero-count cells and expected counts.
    """
    responses = read_responses(spark, data_dir).filter("country IS NOT NULL")
    cells = cell_counts(responses, "ed_level", "remote_work", ["country"])
    return contingency_table(cells, "ed_level", "remote_work", ["country"])


def survey_association_tests(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = _SINGLE_CHOICE,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a chi-square test of independence for each pair of single-choice questions.

    Pairs with no observations still get a row and are reported as not significant.
    """
    pairs = list(combinations(sorted(questions), 2))
    pair_cols = ["column_a", "column_b"]
    stack_args = ", ".join(f"'{a}', '{b}', `{a}`, `{b}`" for a, b in pairs)
    stacked = read_responses(spark, data_dir).selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (column_a, column_b, answer_a, answer_b)"
    )
    cells = cell_counts(stacked, "answer_a", "answer_b", pair_cols)
    results = chi_square_test(cells, "answer_a", "answer_b", pair_cols)
    values_sql = ", ".join(f"('{a}', '{b}')" for a, b in pairs)
    all_pairs = join_group_stats(
        spark.sql(f"VALUES {values_sql} AS (column_a, column_b)"),
        results,
        pair_cols,
        "left",
    )
    filled = all_pairs.fillna({"n": 0, "dof": 0, "chi2": 0.0, "p_value": 1.0})
    return filled.withColumn("significant", is_significant("p_value", alpha))
