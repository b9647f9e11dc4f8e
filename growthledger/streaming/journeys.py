"""Streaming sessionization and purchase attribution for site events that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from growthledger.functions.dates import (
    HOUR,
    MINUTE,
    SECOND,
    microseconds,
    whole_periods,
)
from growthledger.functions.numbers import integer_divide
from growthledger.operators.sequences import activity_spans, as_of_join, with_session
from growthledger.plans.journeys.visits import step_number, filter_valid_actions
from growthledger.sources.keyed import KeyedTable
from growthledger.sources.scratch import cached
from growthledger.streaming.job import StreamingJob

SESSION_GAP = 30 * MINUTE
CLICK_WINDOW = HOUR
_ACTION_INPUTS = {"funnel_events": ("user_id", "ts", "step")}


class VisitSessions(StreamingJob):
    """Sessionize each user's actions, splitting on inactivity gaps of more than 30 minutes.

    Each batch is merged with its users' stored sessions. A late action can move a session's start
    or merge two sessions, in which case the superseded rows are deleted. Spark's session windows
    would need a watermark for this, and would process a hot user key in a single task.
    """

    name = "visit_sessions"
    inputs = _ACTION_INPUTS
    keys = ("session_start", "user_id")
    schema = """user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
        actions bigint, deepest_step int, end_date date"""

    def transform(self, events: DataFrame) -> DataFrame:
        return filter_valid_actions(events).select(
            "user_id", "ts", step_number().alias("step_no")
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        aggregates = count("*").alias("actions"), F.max("step_no").alias("deepest_step")
        return activity_spans(batch, ["user_id"], "ts", SESSION_GAP, *aggregates)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        # Sessions that ended long before the batch began cannot change, so their files are skipped.
        cutoff_date = batch.selectExpr("date(min(session_start)) - 1").first()[0]
        stored = self.table.matching(
            batch.select("user_id"), near=col("end_date") >= cutoff_date
        )
        spans = stored.withColumn("stored_start", col("session_start")).unionByName(
            batch, allowMissingColumns=True
        )
        by_session = with_session(spans, ["user_id"], SESSION_GAP).groupBy(
            "user_id", "session"
        )
        changed = by_session.agg(
            F.max("session_end").alias("session_end"),
            F.sum("actions").alias("actions"),
            F.max("deepest_step").alias("deepest_step"),
            expr("bool_or(stored_start IS NULL) AS has_news"),
            expr("NOT bool_or(stored_start <=> session) AS is_new"),
            # Stored sessions are over 30 minutes apart, so the time range bounds this list's size.
            expr("collect_list(nullif(stored_start, session)) AS absorbed"),
        ).filter("has_news")
        exploded = changed.selectExpr(
            "*", "explode(array_append(absorbed, session)) AS session_start"
        )
        updates = exploded.selectExpr(
            "*",
            "date(session_end) AS end_date",
            "session_start != session AS is_removed",
        )
        self.table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("end_date")


class ClickToPurchase(StreamingJob):
    """Attribute each purchase to the user's latest click in the preceding hour, if any.

    Unmatched purchases are written immediately and updated if their click arrives late, whereas a
    stream-stream outer join would have to wait for a watermark. Clicks are kept in a separate table.
    """

    name = "click_to_purchase"
    inputs = _ACTION_INPUTS
    keys = ("slot", "user_id", "purchased_at")
    day = f"slot div {24 * HOUR // CLICK_WINDOW}"
    schema = """slot bigint, user_id bigint, purchased_at timestamp_ntz,
        clicked_at timestamp_ntz, seconds_to_purchase bigint"""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.clicks = KeyedTable(
            spark,
            f"{self.location}/_clicks",
            "slot bigint, user_id bigint, ts timestamp_ntz",
            ["slot", "user_id", "ts"],
            day=self.day,
        )

    def transform(self, events: DataFrame) -> DataFrame:
        actions = filter_valid_actions(events).filter("step IN ('click', 'purchase')")
        time_slot = integer_divide(microseconds("ts"), CLICK_WINDOW)
        return actions.select("step", time_slot.alias("slot"), "user_id", "ts")

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        new_clicks = batch.filter("step = 'click'").drop("step")
        # Inserting only missing clicks is idempotent, so it is safe to replay after a restart.
        self.clicks.insert_missing(new_clicks)
        affected_purchases = self.table.matching(_with_adjacent_slot(new_clicks, 1))
        purchases = (
            batch.filter("step = 'purchase'")
            .drop("step")
            .unionByName(
                affected_purchases.selectExpr("slot", "user_id", "purchased_at AS ts")
            )
            .distinct()
        )
        with cached(purchases):
            clicks = self.clicks.matching(_with_adjacent_slot(purchases, -1))
            matched = as_of_join(
                _with_event_time(purchases, "purchased_at"),
                _with_event_time(clicks, "clicked_at").drop("slot"),
                ["user_id"],
                "moment",
                CLICK_WINDOW,
                strictly_before=True,
            )
            elapsed_seconds = whole_periods("clicked_at", "purchased_at", SECOND)
            self.table.upsert(
                matched.withColumn("seconds_to_purchase", elapsed_seconds), batch_id
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("slot")


def stream_visit_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize streaming site actions and record each session's deepest funnel step."""
    return VisitSessions(spark, output_dir).catch_up(data_dir)


def stream_click_to_purchase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply last-click attribution to streaming purchases and compute the time to purchase."""
    return ClickToPurchase(spark, output_dir).catch_up(data_dir)


def _with_adjacent_slot(actions: DataFrame, offset: int) -> DataFrame:
    """Return candidate join keys for each action's time slot and the adjacent one at ``offset``."""
    return actions.selectExpr(
        f"explode(array(slot, slot + {offset})) AS slot", "user_id"
    )


def _with_event_time(actions: DataFrame, ts_alias: str) -> DataFrame:
    return actions.withColumn("moment", microseconds("ts")).withColumnRenamed(
        "ts", ts_alias
    )
