"""A/B test analysis: summaries, significance tests, lift and chart data for all experiments."""

from growthledger.plans.experiments.charts import (
    conversion_bootstrap_interval,
    conversion_crosstab,
    conversion_density,
    conversion_histogram,
    conversion_intervals,
)
from growthledger.plans.experiments.lift import (
    adjusted_treatment_effect,
    audience_difference_test,
    conversion_lift,
    conversion_lift_by_segment,
    expected_rollout_lift,
    lift_over_time,
)
from growthledger.plans.experiments.report import experiment_report
from growthledger.plans.experiments.retention import experiment_retention_test
from growthledger.plans.experiments.revenue import (
    experiment_revenue_rank_test,
    experiment_revenue_t_test,
    variance_reduced_revenue_test,
)
from growthledger.plans.experiments.significance import (
    conversion_chi_square,
    conversion_fisher_test,
    conversion_t_test,
    experiment_sensitivity,
    segment_fisher_tests,
    sequential_conversion_test,
    verdict_agreement,
)
from growthledger.plans.experiments.summaries import (
    arm_conversion_rate,
    arm_conversions,
    arm_summary,
    arm_users,
    control_baseline,
    experiment_calendar,
    experiment_integrity_audit,
    experiment_period,
    segment_rate_labels,
)

__all__ = [
    "adjusted_treatment_effect",
    "arm_conversion_rate",
    "arm_conversions",
    "arm_summary",
    "arm_users",
    "audience_difference_test",
    "control_baseline",
    "conversion_bootstrap_interval",
    "conversion_chi_square",
    "conversion_crosstab",
    "conversion_density",
    "conversion_fisher_test",
    "conversion_histogram",
    "conversion_intervals",
    "conversion_lift",
    "conversion_lift_by_segment",
    "conversion_t_test",
    "expected_rollout_lift",
    "experiment_calendar",
    "experiment_integrity_audit",
    "experiment_period",
    "experiment_report",
    "experiment_retention_test",
    "experiment_revenue_rank_test",
    "experiment_revenue_t_test",
    "experiment_sensitivity",
    "lift_over_time",
    "segment_fisher_tests",
    "segment_rate_labels",
    "sequential_conversion_test",
    "variance_reduced_revenue_test",
    "verdict_agreement",
]
