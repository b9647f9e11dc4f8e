"""Frequent itemset mining on the programming languages that respondents use."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    product,
    size,
    sort_array,
    split,
    trim,
)

from growthledger.operators.groups import count_distinct_ids
from growthledger.operators.lookups import look_up
from growthledger.plans.surveys.responses import OPTION_SEPARATOR, read_responses
from growthledger.session import task_count
from growthledger.sources.scratch import materialize

_COMBINATIONS_SCHEMA = (
    "languages string, size int, respondents bigint, share double, lift double"
)


def language_combinations(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent itemsets of two or more languages with support of at least ``min_share``.

    Support is relative to respondents who list any language. ``lift`` is the ratio of observed
    support to the support expected if languages were chosen independently. Languages are merged
    across all responses from the same respondent.
    """
    options = split("language_have_worked_with", OPTION_SEPARATOR)
    user_languages = materialize(
        read_responses(spark, data_dir)
        .select("response_id", explode(options).alias("language"))
        .withColumn("language", trim("language"))
        .filter("response_id IS NOT NULL AND language != ''")
    )
    total_users = count_distinct_ids(
        user_languages, "response_id", [], "respondents"
    ).first()[0]
    min_count = max(math.ceil(Fraction(str(min_share)) * total_users), 1)
    language_counts = count_distinct_ids(
        user_languages, "response_id", ["language"], "users"
    )
    frequent_languages = materialize(language_counts.filter(col("users") >= min_count))

    # Drop infrequent languages first to bound basket size, even if many responses share an ID.
    baskets = materialize(
        look_up(user_languages, frequent_languages.select("language"), ["language"])
        .groupBy("response_id")
        .agg(collect_set("language").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    if (num_baskets := baskets.count()) < min_count:
        return spark.createDataFrame([], _COMBINATIONS_SCHEMA)
    # FPGrowth rounds minimum support up to a count, so subtract 0.5 to absorb floating-point error.
    fpgrowth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets, numPartitions=task_count(spark)
    )
    exploded = (
        fpgrowth.fit(baskets)
        .freqItemsets.filter(size("items") > 1)
        .select(
            array_join(sort_array("items"), OPTION_SEPARATOR).alias("languages"),
            size("items").alias("size"),
            col("freq").alias("respondents"),
            (col("freq") / total_users).alias("share"),
            explode("items").alias("language"),
        )
    )
    by_itemset = look_up(exploded, frequent_languages, ["language"]).groupBy(
        exploded.columns[:-1]
    )
    return by_itemset.agg(
        (col("share") / product(col("users") / total_users)).alias("lift")
    )
