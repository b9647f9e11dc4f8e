"""Advertising analyses for both platforms: KPI reports, audits, rankings and budget models."""

from growthledger.plans.advertising.audits import (
    ad_join_reconciliation,
    adsets_by_booked_campaign,
    adsets_by_current_campaign,
    approx_frequent_utm_tags,
    link_tags,
    utm_tag_audit,
)
from growthledger.plans.advertising.budget import budget_reallocation
from growthledger.plans.advertising.campaigns import (
    ad_fatigue,
    adset_flight_dates,
    campaign_cpc,
    campaign_cpm,
    campaign_ctr,
    campaign_dollars,
    campaign_ranking,
    campaign_romi,
    campaign_spend_spikes,
    costliest_campaigns,
)
from growthledger.plans.advertising.channels import (
    ad_format_kpis,
    ad_measures,
    cost_per_lead,
    daily_ad_totals,
    platform_comparison,
    platform_correlations,
    platform_spend_growth,
    platform_spend_percentiles,
    platform_value_band,
    platform_value_correlates,
    platform_value_fit,
)
from growthledger.plans.advertising.mix import marketing_mix_model
from growthledger.plans.advertising.reports import (
    daily_campaign_report,
    matched_ads,
    monthly_campaign_kpis,
    monthly_campaign_trend,
    unified_ads,
)
from growthledger.plans.advertising.restatements import (
    ads_restatement_upsert,
    restatement_impact,
)
from growthledger.plans.advertising.returns import (
    cohort_payback,
    peak_month_campaigns,
    revenue_vs_ad_spend,
)

__all__ = [
    "ad_fatigue",
    "ad_format_kpis",
    "ad_join_reconciliation",
    "ad_measures",
    "ads_restatement_upsert",
    "adset_flight_dates",
    "adsets_by_booked_campaign",
    "adsets_by_current_campaign",
    "approx_frequent_utm_tags",
    "budget_reallocation",
    "campaign_cpc",
    "campaign_cpm",
    "campaign_ctr",
    "campaign_dollars",
    "campaign_ranking",
    "campaign_romi",
    "campaign_spend_spikes",
    "cohort_payback",
    "cost_per_lead",
    "costliest_campaigns",
    "daily_ad_totals",
    "daily_campaign_report",
    "link_tags",
    "marketing_mix_model",
    "matched_ads",
    "monthly_campaign_kpis",
    "monthly_campaign_trend",
    "peak_month_campaigns",
    "platform_comparison",
    "platform_correlations",
    "platform_spend_growth",
    "platform_spend_percentiles",
    "platform_value_band",
    "platform_value_correlates",
    "platform_value_fit",
    "restatement_impact",
    "revenue_vs_ad_spend",
    "unified_ads",
    "utm_tag_audit",
]
