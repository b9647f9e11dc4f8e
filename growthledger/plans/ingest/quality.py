"""Input profiling and data quality checks that quarantine invalid rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from growthledger.functions.numbers import total
from growthledger.operators.lookups import look_up
from growthledger.operators.ordering import top_k
from growthledger.operators.profiling import profile
from growthledger.session import configured
from growthledger.sources.published import publish_all
from growthledger.sources.scratch import materialize, output_or_scratch
from growthledger.sources.tables import check_tables, read_table

FILE_INPUTS = (
    "facebook_ads_data",
    "ab_test_data",
    "survey_results_public",
    "survey_results_schema",
)
# Let Spark push a fixed 8 MiB Bloom filter of the join keys down to the other side's scan,
# regardless of that table's size. With ten million keys, the false positive rate is 4%.
_RUNTIME_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "10000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "10000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**26),
}


@dataclass(frozen=True)
class AuditedTable:
    """A fact table's date and amount columns, with an optional foreign ``key`` to ``parent``.

    ``is_wide`` marks tables whose rows are several times larger than their hash, e.g. due to URLs.
    """

    name: str
    date: str
    amount: str
    key: str | None = None
    parent: str | None = None
    is_wide: bool = False

    def flaws(self) -> dict[str, str]:
        """Map each rule, except the duplicate check, to the SQL predicate for a violation."""
        conditions = {
            "missing_date": f"{self.date} IS NULL",
            "missing_amount": f"{self.amount} IS NULL",
            "negative_amount": f"{self.amount} < 0",
            "late": f"datediff(date(loaded_at), {self.date}) > 1",
        }
        if self.parent:
            conditions["unmatched"] = f"{self.key} IS NULL OR is_orphan"
        return conditions

    def rules(self) -> dict[str, str]:
        """Map each rule to a SQL expression counting a distinct row's failing ``copies``."""
        count_exprs = {
            rule: f"IF({condition}, copies, 0)"
            for rule, condition in self.flaws().items()
        }
        return {**count_exprs, "repeated": "copies - 1"}


AUDITED_TABLES = (
    AuditedTable(
        "games_payments",
        "payment_date",
        "revenue_amount_usd",
        "user_id",
        "games_paid_users",
    ),
    AuditedTable(
        "facebook_ads_basic_daily",
        "ad_date",
        "spend",
        "adset_id",
        "facebook_adset",
        is_wide=True,
    ),
    AuditedTable("google_ads_basic_daily", "ad_date", "spend", is_wide=True),
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and value count of every column in the four file-based inputs."""
    profiles = (
        profile(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in FILE_INPUTS
    )
    return reduce(DataFrame.unionByName, profiles)


def observation_preview(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the earliest ``count`` observations of each experiment as a preview."""
    df = read_table(spark, data_dir, "ab_test_data")
    sort_columns = ["timestamp", "user_id", "test_group", "conversion", "segment"]
    return top_k(
        df,
        count,
        [asc_nulls_last(column) for column in sort_columns],
        ["experiment_id"],
    )


def input_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the payment and ad rows with missing, negative, late, duplicate or unmatched data.

    Each table's failing rows are published as ``<table>_quarantine``, once per distinct row and
    rule, with the number of ``failing_copies``. The inputs are not modified.
    """
    input_tables = [
        name for table in AUDITED_TABLES for name in (table.name, table.parent) if name
    ]
    check_tables(spark, data_dir, input_tables)
    quarantine_builders = {
        f"{table.name}_quarantine": partial(_find_failing_rows, spark, data_dir, table)
        for table in AUDITED_TABLES
    }
    with configured(spark, _RUNTIME_FILTER_SETTINGS):
        quarantines = publish_all(
            spark, output_or_scratch(spark, output_dir), quarantine_builders
        )
    violation_counts = (
        _count_violations_by_rule(
            table, read_table(spark, data_dir, table.name), quarantine
        )
        for table, quarantine in zip(AUDITED_TABLES, quarantines.values())
    )
    return reduce(DataFrame.unionByName, violation_counts)


def _find_failing_rows(
    spark: SparkSession, data_dir: str, table: AuditedTable
) -> DataFrame:
    df = read_table(spark, data_dir, table.name)
    flagged = df
    if table.parent:
        # There are far fewer orphan keys than matched keys, so they are more likely to be broadcast.
        parent_df = read_table(spark, data_dir, table.parent)
        orphan_keys = materialize(
            df.select(table.key).distinct().join(parent_df, table.key, "anti")
        )
        flagged = look_up(
            df, orphan_keys.withColumn("is_orphan", lit(True)), [table.key], "left"
        )
    rules = table.rules()
    if not table.is_wide:
        return _find_rule_violations(
            _deduplicate_with_counts(flagged), df.columns, rules
        )
    # Most rows are valid, and rescanning wide rows is cheaper than shuffling them.
    duplicates = _find_rule_violations(
        _find_duplicate_rows(df), df.columns, {"repeated": rules.pop("repeated")}
    )
    invalid_rows = flagged.filter(" OR ".join(table.flaws().values()))
    return _find_rule_violations(
        _deduplicate_with_counts(invalid_rows), df.columns, rules
    ).unionByName(duplicates)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def _find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return rows with multiple ``copies``. All columns are compared; hashes only prefilter.

    The semi join removes no duplicates. It triggers Spark's runtime filter, which drops rows with
    a unique hash at scan time. It comes after the groupBy so that partial aggregation collapses
    heavily duplicated rows before any shuffle.
    """
    hashed = df.withColumn("mark", xxhash64(*df.columns))
    duplicate_hashes = materialize(
        _deduplicate_with_counts(hashed.select("mark")).filter("copies > 1")
    )
    # Spark only builds a runtime filter from a join side that has a filter in its plan.
    return (
        _deduplicate_with_counts(hashed)
        .filter("copies > 1")
        .join(duplicate_hashes.filter("copies > 1"), "mark", "semi")
    )


def _find_rule_violations(
    distinct_rows: DataFrame, columns: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Return one row per distinct row and violated ``rule``, with its ``failing_copies``."""
    stack_args = ", ".join(
        f"'{rule}', {count_expr}" for rule, count_expr in rules.items()
    )
    return distinct_rows.selectExpr(
        *columns, f"stack({len(rules)}, {stack_args}) AS (rule, failing_copies)"
    ).filter("failing_copies > 0")


def _count_violations_by_rule(
    table: AuditedTable, df: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count the table's failing rows per rule, including rules with no violations."""
    rule = col("rule")
    rule_totals = (
        total("failing_copies", rule == name).alias(name) for name in table.rules()
    )
    return (
        quarantine.agg(*rule_totals)
        .unpivot([], None, "rule", "failing_rows")
        .select(
            lit(table.name).alias("table_name"),
            "rule",
            df.select(F.count("*")).scalar().alias("total_rows"),
            "failing_rows",
        )
    )
