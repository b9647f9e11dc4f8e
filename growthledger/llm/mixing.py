"""Weighted source mixing with an exact word budget per source.

Each source's documents are ordered by a seeded hash. The mix includes as many full epochs as fit
in the budget, then takes documents in order until the budget is exhausted. The cutoff key is found
with prefix sums over narrow rows, so the texts themselves are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from growthledger.llm.corpus import WORD_PATTERN, read_corpus, text_or_empty, word_count
from growthledger.llm.prefix_sums import with_prefix_sums
from growthledger.llm.shuffles import join_lookup, store


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, nulls last."""
    sources_df = store(docs.select(col("source").cast("string")).distinct())
    ranked_df = with_prefix_sums(sources_df, {"place": lit(1)}, ["source"])
    weight = get(
        lit([float(x) for x in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return ranked_df.select("source", weight.alias("weight"))


def allocate_mix(
    df: DataFrame,
    weights_df: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id", "size"),
) -> DataFrame:
    """Allocate the mix budget across rows with ``source`` and ``size`` columns.

    The budget is ``share`` times the total size, split across sources by ``weights_df`` (source,
    weight). Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed by weight. A null source is treated like any other, and sources without a positive
    weight get no allocation.

    Adds ``source_size``, ``target``, ``copies`` (number of full copies), ``extra`` (size of one
    additional truncated copy) and ``taken``, which sums to each source's rounded target. Rows are
    ordered by a hash of ``keys``, so results are reproducible. Rows with the same hash are
    allocated sequentially. A null size counts as 0.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs cannot be negative")
    keyed_df = df.withColumn("size", zeroifnull("size").cast("long")).withColumns(
        {"_source": _source_join_key(), "_key": xxhash64(lit(seed), *keys)}
    )
    sizes_df = store(
        keyed_df.groupBy("_source", "_key").agg(F.sum("size").alias("size"))
    )
    cutoffs_df = _compute_epoch_cutoffs(
        sizes_df, _compute_source_targets(sizes_df, weights_df, share, max_epochs)
    )
    joined_df = join_lookup(keyed_df, cutoffs_df, ["_source"])

    size = col("size")
    at_cutoff = col("_key").eqNullSafe(col("_cut_key"))
    before_cutoff = coalesce(col("_key") < col("_cut_key"), lit(False))
    full_copies_df = joined_df.filter(~at_cutoff).withColumns(
        {
            "copies": col("_epochs") + before_cutoff.cast("long"),
            "extra": lit(0).cast("long"),
        }
    )
    remaining_budget = col("_cut_size") - col("_before")
    boundary_df = with_prefix_sums(
        store(joined_df.filter(at_cutoff)), {"_before": size}, ["size"], ["_source"]
    )
    boundary_copies_df = boundary_df.withColumns(
        {
            "copies": col("_epochs") + (remaining_budget >= size).cast("long"),
            "extra": when(
                remaining_budget.between(1, size - 1), remaining_budget
            ).otherwise(0),
        }
    )
    return (
        full_copies_df.unionByName(
            boundary_copies_df.drop("_before"), allowMissingColumns=True
        )
        .withColumn("taken", col("copies") * size + col("extra"))
        .drop("_source", "_key", "_epochs", "_cut_key", "_cut_size")
    )


def mix_documents(
    docs: DataFrame,
    weights_df: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus: one row per copy from :func:`allocate_mix`, with its ``epoch``.

    At most one row per source is truncated, after the last word that fits in the budget. Documents
    without words use no budget and are repeated along with their neighbours in hash order.
    """
    sized_df = docs.select(
        struct("*").alias("row"), "doc_id", "source", "text"
    ).withColumn("size", word_count(text_or_empty()))
    allocated_df = allocate_mix(
        sized_df, weights_df, share, max_epochs, seed, ["doc_id", "text"]
    )
    num_copies = (col("copies") + (col("extra") > 0).cast("long")).cast("int")
    exploded_df = allocated_df.select(
        "row.*",
        col("copies").alias("_copies"),
        col("extra").cast("int").alias("_extra"),
        posexplode(array_repeat(lit(0), num_copies)).alias("_epoch", "_unit"),
    )
    spaced_words = regexp_extract_all(
        "text", lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(F.slice(spaced_words, 1, col("_extra")), "")
    text = when(col("_epoch") < col("_copies"), col("text")).otherwise(truncated_text)
    return exploded_df.withColumns({"text": text, "epoch": col("_epoch")}).drop(
        "_copies", "_extra", "_epoch", "_unit"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Allocate words per document with source weights 3, 1, 2, ... and 150% of the corpus size."""
    sized_df = store(
        read_corpus(spark, data_dir).select(
            "doc_id",
            col("source").cast("string"),
            word_count(text_or_empty()).alias("size"),
        )
    )
    return allocate_mix(sized_df, assign_cyclic_weights(sized_df), seed=seed).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size and its target, ``min(cap, scale * weight)``, by water-filling.

    Sources reach their caps in order of ``cap / weight``. Assuming that all sources before a given
    one are capped yields a lower bound on the common scale, and the true scale is the largest bound.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    source_weights_df = weights_df.groupBy(_source_join_key().alias("_source")).agg(
        F.max("weight").alias("weight")
    )
    totals_df = sizes_df.groupBy("_source").agg(F.sum("size").alias("source_size"))
    sources_df = store(totals_df.join(source_weights_df, "_source", "left"))
    corpus_size, total_weight = sources_df.select(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(when(weight > 0, weight)))
    ).first()
    cumulative_df = with_prefix_sums(
        sources_df.filter(weight > 0).withColumn("full_at", cap / weight),
        {"capped_size": cap, "capped_weight": weight},
        ["full_at", "_source"],
    )
    remaining_budget = share * corpus_size - col("capped_size")
    scale = cumulative_df.select(
        F.max(try_divide(remaining_budget, total_weight - col("capped_weight")))
    ).first()
    target = when(weight > 0, least(cap, weight * float(scale[0] or 0))).otherwise(0.0)
    return sources_df.select("_source", "source_size", target.alias("target"))


def _compute_epoch_cutoffs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add each source's full epoch count, partial-epoch cutoff key and budget left at that key."""
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    remainders_df = targets_df.select("_source", (budget % epoch_size).alias("rest"))
    offsets_df = with_prefix_sums(
        sizes_df, {"start": col("size")}, ["_key"], ["_source"]
    )
    cutoffs_df = (
        join_lookup(offsets_df, remainders_df, ["_source"])
        .withColumn("_cut_size", col("rest") - col("start"))
        .filter(col("_cut_size").between(1, col("size")))
        .select("_source", col("_key").alias("_cut_key"), "_cut_size")
    )
    epochs_df = targets_df.withColumn(
        "_epochs", call_function("div", budget, epoch_size)
    )
    return store(epochs_df.join(cutoffs_df, "_source", "left"))
