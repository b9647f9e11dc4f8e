"""Survey response analysis: completeness, answers, work experience and compensation."""

from growthledger.plans.surveys.answers import (
    answer_counts,
    complete_responses,
    fully_answered,
    online_learner_counts,
    online_learning_answers,
    python_share,
    remote_work_by_education,
    remote_work_categories,
    respondent_count,
    responses_with_python_flag,
    survey_association_tests,
)
from growthledger.plans.surveys.compensation import (
    approx_compensation_quantiles,
    compensation_box_summary,
    compensation_by_education,
    compensation_by_language,
    compensation_by_segment,
    compensation_density,
    pay_disclosure,
    pay_premiums,
    pay_ranking,
    top_earners,
)
from growthledger.plans.surveys.experience import (
    experience_by_education,
    experience_density,
    experience_histogram,
    mean_experience_by_workplace,
    typical_experience,
    work_exp_central_tendency,
    work_exp_grouped_summary,
)
from growthledger.plans.surveys.languages import language_combinations
from growthledger.plans.surveys.report import survey_report
from growthledger.plans.surveys.weighting import survey_nonresponse_weights

__all__ = [
    "answer_counts",
    "approx_compensation_quantiles",
    "compensation_box_summary",
    "compensation_by_education",
    "compensation_by_language",
    "compensation_by_segment",
    "compensation_density",
    "complete_responses",
    "experience_by_education",
    "experience_density",
    "experience_histogram",
    "fully_answered",
    "language_combinations",
    "mean_experience_by_workplace",
    "online_learner_counts",
    "online_learning_answers",
    "pay_disclosure",
    "pay_premiums",
    "pay_ranking",
    "python_share",
    "remote_work_by_education",
    "remote_work_categories",
    "respondent_count",
    "responses_with_python_flag",
    "survey_association_tests",
    "survey_nonresponse_weights",
    "survey_report",
    "top_earners",
    "typical_experience",
    "work_exp_central_tendency",
    "work_exp_grouped_summary",
]
