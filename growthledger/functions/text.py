"""URL tracking tag extraction, free-text matching and display formatting."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, nullif, regexp_extract

from growthledger.functions.columns import ColumnOrName, as_column
from growthledger.functions.numbers import rounded_ratio

# Matches a URL tag. Its value ends at the next parameter, the fragment or a "$" placeholder.
TAG_PATTERN = "{key}=([^&#$]+)"
# Sentinel value that exporters write for an unset tag.
UNSET_TAG = "nan"


def raw_tag(url_parameters: ColumnOrName, key: str = "utm_campaign") -> Column:
    """Extract the first non-empty value after ``key=`` verbatim; null if there is none.

    The key is case-sensitive and also matches as a suffix, as in ``old_utm_campaign``.
    """
    pattern = TAG_PATTERN.format(key=re.escape(key))
    return nullif(regexp_extract(url_parameters, pattern, 1), lit(""))


def normalize_tag(tag: ColumnOrName) -> Column:
    """Lowercase a tag and map the unset sentinel to null, without trimming or URL-decoding."""
    return nullif(lower(tag), lit(UNSET_TAG))


def clean_tag(url_parameters: ColumnOrName, key: str = "utm_campaign") -> Column:
    """Extract a tag with :func:`raw_tag` and normalize it."""
    return normalize_tag(raw_tag(url_parameters, key))


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check for a case-insensitive regex match anywhere in the text; null for null text."""
    return as_column(text).rlike(f"(?iu){pattern}")


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio of counts like ``12.50%``; null unless the denominator is positive."""
    return concat(rounded_ratio(numerator, denominator, 100).cast("string"), lit("%"))
