"""Field splitting, type parsing and type inference for RFC 4180 CSV records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    col,
    concat,
    count,
    element_at,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    split,
    substring,
    transform,
    when,
)

from growthledger.functions.dates import parse_date, parse_timestamp

# Missing-value tokens used by spreadsheet and DataFrame exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Candidate types for inference. If several parse equally many values, the first listed is used.
INFERRED_TYPES = ("bigint", "double", "date", "timestamp_ntz")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
# Stricter than Spark's casts, which accept padding, fractional input for integers and type suffixes.
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|-?inf"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}
# Record status when a field of the given type fails to parse, in order of precedence.
_PARSE_ERROR_CODES = {
    "date": "bad_date",
    "timestamp_ntz": "bad_time",
    "boolean": "bad_flag",
}


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return when(is_plain, split(record, ",")).when(
        record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, unquote),
    )


def parse_records(
    records: DataFrame, columns: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Parse ``raw_text`` into the declared columns and append them, along with a ``status``.

    Fields are mapped by position unless the records come from :func:`.with_layout`. In order of
    precedence, the status is ``bad_shape`` for malformed quoting or a wrong field count; ``bad_date``,
    ``bad_time``, ``bad_flag`` or ``bad_number`` for an unparseable field; and otherwise ``ok``. Only
    ``ok`` records have parsed values. If ``strict``, an unparseable date or timestamp fails the job.
    """
    passthrough_cols = [
        name for name in records.columns if name not in ("_width", "_places")
    ]
    if "_places" not in records.columns:
        default_positions = sequence(lit(0), lit(len(columns) - 1))
        records = records.withColumns(
            {"_width": lit(len(columns)), "_places": default_positions}
        )
    fields = col("_fields")
    is_well_formed = array_size("_fields").eqNullSafe(col("_width"))
    text_cols = {
        f"_text_{i}": null_if_missing(
            when(is_well_formed, get(fields, col("_places")[i]))
        )
        for i in range(len(columns))
    }
    value_cols = {
        f"_value_{i}": try_parse(col(f"_text_{i}"), data_type, strict)
        for i, data_type in enumerate(columns.values())
    }
    error_clauses = " ".join(
        f"WHEN _text_{i} IS NOT NULL AND _value_{i} IS NULL THEN '{error_code}'"
        for error_code in (*_PARSE_ERROR_CODES.values(), "bad_number")
        for i, data_type in enumerate(columns.values())
        if _PARSE_ERROR_CODES.get(data_type, "bad_number") == error_code
    )
    split_df = records.withColumn("_fields", split_fields(col("raw_text")))
    return (
        split_df.withColumns({**text_cols, "_well_formed": is_well_formed})
        .withColumns(value_cols)
        .selectExpr(
            *(f"`{name}`" for name in passthrough_cols),
            f"CASE WHEN NOT _well_formed THEN 'bad_shape' {error_clauses} ELSE 'ok' END AS status",
            *(
                f"IF(status = 'ok', _value_{i}, NULL) AS `{name}`"
                for i, name in enumerate(columns)
            ),
        )
    )


def infer_types(
    cells: DataFrame, by: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Infer each group's ``data_type`` from all of its ``text`` values.

    Picks the type that parses the most values, or ``string`` if it parses under ``min_percent`` of
    them. Also returns the ``non_missing`` and ``unreadable`` value counts.
    """
    text = col("text")
    match_counts = array(
        *(count(try_parse(text, data_type)) for data_type in INFERRED_TYPES)
    )
    grouped = cells.withColumn("text", null_if_missing(text)).groupBy(*by)
    grouped = grouped.agg(count(text).alias("non_missing"), match_counts.alias("fits"))
    max_matches = array_max("fits")
    non_missing = col("non_missing")
    best_type = element_at(
        lit(list(INFERRED_TYPES)), array_position("fits", max_matches).cast("int")
    )
    meets_threshold = (max_matches > 0) & (
        100 * max_matches >= min_percent * non_missing
    )
    return grouped.select(
        *by,
        when(meets_threshold, best_type).otherwise("string").alias("data_type"),
        "non_missing",
        when(meets_threshold, non_missing - max_matches)
        .otherwise(0)
        .alias("unreadable"),
    )


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def try_parse(text: Column, data_type: str, strict: bool = False) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid.

    If ``strict``, an invalid date or timestamp fails the job instead.
    """
    if data_type == "date":
        return parse_date(text, strict)
    if data_type == "timestamp_ntz":
        return parse_timestamp(text, strict)
    if pattern := _NUMBER_PATTERNS.get(data_type):
        return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
    return text.try_cast(data_type)
