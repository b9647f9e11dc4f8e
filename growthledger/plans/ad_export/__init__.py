"""Spend and return analyses of the campaign export: totals, distributions, correlations, fits."""

from growthledger.plans.ad_export.exploration import (
    ad_spend_exploration,
    export_campaign_names,
    export_date_texts,
    export_measures,
    export_timeline,
    export_year,
)
from growthledger.plans.ad_export.spending import (
    campaign_overall_romi,
    campaign_spend_range,
    campaign_summary,
    daily_romi,
    daily_spend,
    romi_box_summary,
    romi_histogram,
    romi_outlier_days,
    romi_usual_range,
    romi_volatility,
)
from growthledger.plans.ad_export.value import (
    ad_correlation_matrix,
    ad_value_regression,
    robust_spend_value_fit,
    spend_value_bootstrap_band,
    spend_value_fit,
    spend_value_fit_band,
    spend_value_scatter_sample,
    value_correlation_extremes,
    value_rank_correlations,
)

__all__ = [
    "ad_correlation_matrix",
    "ad_spend_exploration",
    "ad_value_regression",
    "campaign_overall_romi",
    "campaign_spend_range",
    "campaign_summary",
    "daily_romi",
    "daily_spend",
    "export_campaign_names",
    "export_date_texts",
    "export_measures",
    "export_timeline",
    "export_year",
    "robust_spend_value_fit",
    "romi_box_summary",
    "romi_histogram",
    "romi_outlier_days",
    "romi_usual_range",
    "romi_volatility",
    "spend_value_bootstrap_band",
    "spend_value_fit",
    "spend_value_fit_band",
    "spend_value_scatter_sample",
    "value_correlation_extremes",
    "value_rank_correlations",
]
