"""Recurring revenue: MRR and its movements, lifetime value, retention and payer models."""

from growthledger.plans.revenue.audience import (
    approx_paid_users,
    game_arppu,
    game_payers,
    next_payer_months,
    older_device_users,
    payer_profiles,
    previous_payer_months,
    profiled_payer_months,
)
from growthledger.plans.revenue.bridge import (
    payer_tier_migration,
    revenue_bridge,
    revenue_by_segment,
    revenue_dashboard_extract,
    user_mrr_movements,
)
from growthledger.plans.revenue.forecast import mrr_forecast
from growthledger.plans.revenue.games import game_cross_sell, payment_volume_anomalies
from growthledger.plans.revenue.lifetime import (
    contraction_watchlist,
    customer_lifetime,
    customer_lifetime_value,
    lifetime_by_segment,
    winback_candidates,
)
from growthledger.plans.revenue.outlook import (
    cohort_value_projection,
    expected_payer_lifetime,
)
from growthledger.plans.revenue.predictions import (
    churn_prediction,
    future_value_prediction,
    payer_clusters,
)
from growthledger.plans.revenue.pricing import (
    average_payment,
    average_payment_interval,
    commonest_prices,
    gross_revenue_and_refunds,
    median_payment,
    payment_histogram,
    payment_kinds,
    payment_log,
    refunded_users,
    revenue_by_load_month,
)
from growthledger.plans.revenue.refresh import revenue_incremental_refresh
from growthledger.plans.revenue.report import (
    payer_arppu,
    payer_churn,
    payer_churn_rate,
    payer_churned_revenue,
    payer_contraction,
    payer_count,
    payer_expansion,
    payer_mrr,
    payer_new_mrr,
    payer_revenue_churn_rate,
    revenue_report,
)
from growthledger.plans.revenue.retention import (
    cohort_retention,
    net_revenue_retention,
    new_paid_users,
    payer_state_projection,
    payer_survival_curve,
)
from growthledger.plans.revenue.segments import payer_change_drivers
from growthledger.plans.revenue.trends import (
    best_and_worst_months,
    game_revenue,
    game_revenue_index,
    game_revenue_swings,
    mrr_change_drivers,
    mrr_change_factors,
    revenue_seasonality,
)

__all__ = [
    "approx_paid_users",
    "average_payment",
    "average_payment_interval",
    "best_and_worst_months",
    "churn_prediction",
    "cohort_retention",
    "cohort_value_projection",
    "commonest_prices",
    "contraction_watchlist",
    "customer_lifetime",
    "customer_lifetime_value",
    "expected_payer_lifetime",
    "future_value_prediction",
    "game_arppu",
    "game_cross_sell",
    "game_payers",
    "game_revenue",
    "game_revenue_index",
    "game_revenue_swings",
    "gross_revenue_and_refunds",
    "lifetime_by_segment",
    "median_payment",
    "mrr_change_drivers",
    "mrr_change_factors",
    "mrr_forecast",
    "net_revenue_retention",
    "new_paid_users",
    "next_payer_months",
    "older_device_users",
    "payer_arppu",
    "payer_change_drivers",
    "payer_churn",
    "payer_churn_rate",
    "payer_churned_revenue",
    "payer_clusters",
    "payer_contraction",
    "payer_count",
    "payer_expansion",
    "payer_mrr",
    "payer_new_mrr",
    "payer_profiles",
    "payer_revenue_churn_rate",
    "payer_state_projection",
    "payer_survival_curve",
    "payer_tier_migration",
    "payment_histogram",
    "payment_kinds",
    "payment_log",
    "payment_volume_anomalies",
    "previous_payer_months",
    "profiled_payer_months",
    "refunded_users",
    "revenue_bridge",
    "revenue_by_load_month",
    "revenue_by_segment",
    "revenue_dashboard_extract",
    "revenue_incremental_refresh",
    "revenue_report",
    "revenue_seasonality",
    "user_mrr_movements",
    "winback_candidates",
]
