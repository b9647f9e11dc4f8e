"""Data ingestion: previews, CSV loads, profiling and quality checks."""

from growthledger.plans.ingest.exports import (
    ads_csv_load,
    experiment_csv_load,
    export_preview,
    survey_csv_load,
)
from growthledger.plans.ingest.inferred import inferred_csv_load
from growthledger.plans.ingest.quality import (
    input_quality_audit,
    observation_preview,
    profile_columns,
)

__all__ = [
    "ads_csv_load",
    "experiment_csv_load",
    "export_preview",
    "inferred_csv_load",
    "input_quality_audit",
    "observation_preview",
    "profile_columns",
    "survey_csv_load",
]
