"""Batch analyses, grouped by subject.

Each takes a SparkSession and a data directory and returns a DataFrame. Those that accept an
``output_dir`` also publish tables there. If it is omitted, they write to a scratch directory that
is removed when the application exits.
"""

from growthledger.plans.suite import report_suite_refresh

__all__ = ["report_suite_refresh"]
