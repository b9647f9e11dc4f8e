"""Nonresponse weighting to adjust pay statistics for respondents who do not report pay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, least

from growthledger.functions.numbers import finite_or_null
from growthledger.operators.groups import (
    expand_grouping_levels,
    join_group_stats,
    join_group_stats_skewed,
)
from growthledger.operators.raking import rake
from growthledger.plans.surveys.responses import PAY, RESPONSES_TABLE, read_responses
from growthledger.sources.published import publish, publish_all
from growthledger.sources.scratch import materialize, output_or_scratch
from growthledger.sources.tables import check_tables

_QUESTIONS = ["country", "ed_level", "remote_work"]


def survey_nonresponse_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rake responses that report pay to full-sample margins for country, education and remote work.

    Returns one row per cell with the count ``n`` of those responses, their ``mean_comp`` and the
    per-response ``weight``. Null answers form their own category. Categories in which nobody
    reports pay cannot be weighted, so their responses are excluded from the targets.

    Also publishes ``weighted_responses``, ``weight_margins`` (target and summed weight per
    category) and ``weighted_pay`` (weighted and unweighted mean pay).
    """
    check_tables(spark, data_dir, [RESPONSES_TABLE])
    responses = read_responses(spark, data_dir)
    pay = finite_or_null(PAY)
    cells = responses.groupBy(_QUESTIONS).agg(
        count(pay).alias("n"), avg(pay).alias("mean_comp"), count("*").alias("rows")
    )
    min_margin = least(
        *(F.sum("n").over(Window.partitionBy(name)) for name in _QUESTIONS)
    )
    cells = materialize(
        cells.withColumn("stating", min_margin).filter("stating > 0").drop("stating")
    )
    output_dir = output_or_scratch(spark, output_dir)
    output_path = f"{output_dir}/survey_nonresponse_weights"
    weights = publish(rake(cells, _QUESTIONS).drop("rows"), output_path)

    def build_weighted_responses() -> DataFrame:
        weighted = join_group_stats_skewed(
            responses.filter(pay.isNotNull()), weights, _QUESTIONS, "n"
        )
        return weighted.drop("n", "mean_comp")

    def build_weight_margins() -> DataFrame:
        joined = join_group_stats(
            cells, weights.select(*_QUESTIONS, "weight"), _QUESTIONS, "left"
        )
        answers = joined.unpivot(
            ["rows", "n", "weight"], _QUESTIONS, "question", "answer"
        )
        return answers.groupBy("question", "answer").agg(
            expr("sum(rows) AS target"), expr("sum(n * weight) AS summed_weight")
        )

    def build_weighted_pay() -> DataFrame:
        scoped = expand_grouping_levels(
            weights, "scope", {"all": [], "country": ["country"]}
        )
        return scoped.groupBy("scope", "country").agg(
            expr("sum(n) AS n"),
            expr("sum(n * mean_comp) / sum(n) AS mean_comp"),
            expr("sum(n * weight * mean_comp) / sum(n * weight) AS weighted_mean_comp"),
        )

    builders = {
        "weighted_responses": build_weighted_responses,
        "weight_margins": build_weight_margins,
        "weighted_pay": build_weighted_pay,
    }
    publish_all(spark, output_dir, builders)
    return weights
