"""Structured Streaming jobs that incrementally update result tables as input files arrive."""

from growthledger.streaming.advertising import stream_daily_campaign_kpis
from growthledger.streaming.experiments import stream_experiment_monitor
from growthledger.streaming.journeys import (
    stream_click_to_purchase,
    stream_visit_sessions,
)
from growthledger.streaming.revenue import stream_monthly_revenue, stream_payer_status

__all__ = [
    "stream_click_to_purchase",
    "stream_daily_campaign_kpis",
    "stream_experiment_monitor",
    "stream_monthly_revenue",
    "stream_payer_status",
    "stream_visit_sessions",
]
