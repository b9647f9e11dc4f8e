"""Quality filters for repetition within a document and boilerplate across a host's documents.

Uses only built-in DataFrame functions. Line counting shuffles hashes rather than the line text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from growthledger.llm.corpus import (
    WORD_PATTERN,
    document_key_columns,
    evaluate_once,
    read_corpus,
    text_or_empty,
    words,
)
from growthledger.llm.shuffles import join_lookup, store

SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW_SIZE = 5


def with_text_statistics(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add per-document text statistics. All counts are 0 for a null or empty text.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (lines
    that contain a word and duplicate an earlier line); ``n_repeat_words`` (words covered by
    repeated word 5-grams); and ``base_failed`` (too few words or too many repeated words).
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    docs_with_stats = docs.withColumn(
        "_counts", evaluate_once(words(text), _word_counts)
    ).withColumns(
        {
            "n_words": col("_counts.words").cast("long"),
            "word_chars": col("_counts.chars").cast("long"),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": evaluate_once(lines, _count_duplicates).cast("long"),
            "n_repeat_words": col("_counts.repeated").cast("long"),
        }
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    failed = (col("n_words") < min_words) | is_repetitive
    return docs_with_stats.withColumn("base_failed", failed).drop("_counts")


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = 5,
    max_share: float = 0.001,
    max_removed_share: float = 0.5,
) -> DataFrame:
    """Remove the lines that occur in many documents of one host, such as footers and notices.

    Lines are compared on their lowercased alphanumeric characters; lines with none are always kept.
    A line is removed if it occurs in more than ``max_documents`` and more than ``max_share`` of the
    host's documents. Identical texts count as one document, so duplicates are not mistaken for
    boilerplate. Rows with a null host are treated as a single host.

    Adds ``clean_text`` (empty for a null text), ``n_removed_lines``, and ``depleted``: whether
    more than ``max_removed_share`` of the alphanumeric characters were removed.
    """
    keyed_docs = docs.withColumns(
        {**document_key_columns(), "_host": xxhash64(col(host_col).cast("string"))}
    )
    doc_keys = ["_id", "_mark", "_host"]
    line_metadata = transform(
        _normalize_lines(),
        lambda x: struct(xxhash64(x).alias("line"), length(x).alias("chars")),
    )
    hashed_docs = store(
        keyed_docs.select(
            *doc_keys,
            xxhash64(text_or_empty()).alias("content"),
            line_metadata.alias("lines")
        )
    )
    frequent_lines = store(_find_frequent_lines(hashed_docs, max_documents, max_share))

    total_chars = aggregate("lines.chars", lit(0), lambda total, chars: total + chars)
    lines = hashed_docs.withColumn("all_chars", total_chars).select(
        *doc_keys, "all_chars", posexplode("lines").alias("place", "entry")
    )
    removed_lines = join_lookup(
        lines.select("*", "entry.*").drop("entry"), frequent_lines, ["_host", "line"]
    )
    removals_by_doc = (
        removed_lines.distinct()
        .groupBy(*doc_keys)
        .agg(
            collect_list("place").alias("_removed"),
            (F.sum("chars") > max_removed_share * F.max("all_chars")).alias(
                "_depleted"
            ),
        )
    )
    removed_indices = coalesce("_removed", array().cast("array<int>"))
    output_columns = {
        "clean_text": evaluate_once(
            split(text_or_empty(), "\n"), lambda x: _drop_lines_at(x, removed_indices)
        ),
        "n_removed_lines": size(removed_indices).cast("long"),
        "depleted": coalesce("_depleted", lit(False)),
    }
    cleaned_docs = join_lookup(
        keyed_docs, store(removals_by_doc), doc_keys, "left"
    ).withColumns(output_columns)
    return cleaned_docs.drop(*doc_keys, "_removed", "_depleted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the text and boilerplate filters."""
    return remove_frequent_lines(
        with_text_statistics(read_corpus(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & ~col("depleted")).alias("kept"),
        "n_removed_lines",
    )


def _normalize_lines() -> Column:
    """Split the text into lowercased lines containing only alphanumeric characters."""
    # Most removed characters are spaces, and a literal replace is much faster than the regex.
    without_spaces = replace(lower(text_or_empty()), lit(" "))
    return split(regexp_replace(without_spaces, r"[^\p{L}\p{N}\n]+", ""), "\n")


def _find_frequent_lines(
    hashed_docs: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    """Return the (host, line hash) pairs whose document frequency exceeds both thresholds."""
    doc_count = count_distinct("content")
    host_thresholds = hashed_docs.groupBy("_host").agg(
        (doc_count * max_share).alias("limit")
    )
    candidate_lines = (
        hashed_docs.select("_host", "content", inline("lines"))
        .filter(col("chars") > 0)
        .groupBy("_host", "line")
        .agg(doc_count.alias("documents"))
        .filter(col("documents") > max_documents)
    )
    return (
        join_lookup(candidate_lines, store(host_thresholds), ["_host"])
        .filter(col("documents") > col("limit"))
        .select("_host", "line")
    )


def _drop_lines_at(lines: Column, indices: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
    return array_join(transform(retained_indices, lambda i: lines[i]), "\n")


def _word_counts(found: Column) -> Column:
    windows = transform(
        sequence(lit(0), size(found) - _REPEAT_WINDOW_SIZE),
        lambda start: xxhash64(
            *[found[start + offset] for offset in range(_REPEAT_WINDOW_SIZE)]
        ),
    )
    repeated = when(
        size(found) > _REPEAT_WINDOW_SIZE, evaluate_once(windows, _count_repeated_words)
    ).otherwise(0)
    return struct(
        size(found).alias("words"),
        length(concat_ws("", found)).alias("chars"),
        repeated.alias("repeated"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. Texts without repeats skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_windows, i - 1)
            next_entry = get(sorted_windows, i + 1)
            return (entry["mark"] == prev_entry["mark"]) | (
                entry["mark"] == next_entry["mark"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda x, i: least(x - get(starts, i - 1), lit(_REPEAT_WINDOW_SIZE))
        )
        return aggregate(increments, lit(0), lambda total, increment: total + increment)

    indexed_windows = transform(
        windows, lambda x, i: struct(x.alias("mark"), i.alias("start"))
    )
    starts = evaluate_once(sort_array(indexed_windows), find_duplicate_starts)
    return when(
        _count_duplicates(windows) > 0, evaluate_once(starts, count_covered_words)
    ).otherwise(0)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))
