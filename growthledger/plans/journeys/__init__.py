"""Site visits: funnels and purchase attribution to campaigns and traffic sources."""

from growthledger.plans.journeys.attribution import (
    acquisition_by_source,
    campaign_payback,
    campaign_revenue_attribution,
    channel_removal_effect,
    multi_touch_attribution,
)
from growthledger.plans.journeys.dashboard import marketing_dashboard_extract
from growthledger.plans.journeys.visits import (
    funnel_by_source,
    landings_by_campaign,
    landings_by_source,
    marketing_funnel,
    visitor_funnel,
    visitor_tenure,
)

__all__ = [
    "acquisition_by_source",
    "campaign_payback",
    "campaign_revenue_attribution",
    "channel_removal_effect",
    "funnel_by_source",
    "landings_by_campaign",
    "landings_by_source",
    "marketing_dashboard_extract",
    "marketing_funnel",
    "multi_touch_attribution",
    "visitor_funnel",
    "visitor_tenure",
]
