"""Language identification with an interpolated Kneser-Ney character model for each language.

A model is stored as sorted arrays of n-gram hashes with their log probabilities, and of context
hashes with their back-off weights. Each text is assigned the language with the lowest
per-character cross-entropy, and is rejected if that value exceeds the language's threshold.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    median,
    percentile,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from growthledger.llm.blocks import (
    block_slices,
    map_blocks,
    lengths_to_offsets,
    limit_arrow_batch_size,
    to_list_array,
    concat_ranges,
    to_struct_array,
    segment_sums,
    generate_hash_seeds,
)
from growthledger.llm.corpus import in_fold, read_corpus, text_or_empty
from growthledger.llm.shuffles import join_lookup, store

UNDETERMINED = "und"
# Sorted hashes and their corresponding log2 values.
NgramTable = tuple[np.ndarray, np.ndarray]
# One entry per order, starting at 1: (n-gram log probabilities, context log back-off weights).
CharacterModel = list[tuple[NgramTable, NgramTable]]

_SPACE = 0x20
_UNSEEN_CHARACTER_BITS = 16.0
_CALIBRATION_INTERVAL = 5
_SAMPLE_MARGIN = 1.25


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their rejection thresholds in bits per character."""

    order: int
    models: Mapping[str, CharacterModel]
    thresholds: Mapping[str, float]


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    max_rows_per_language: int = 2_500,
    max_ngrams_per_order: int = 200_000,
    false_rejection_rate: float = 0.002,
) -> LanguageIdentifier:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    Up to ``max_rows_per_language`` rows are sampled by hash, and every fifth one is held out to
    calibrate the rejection threshold. The threshold is the midpoint between the median
    cross-entropies of in-language and out-of-language texts, raised if needed so that in-language
    rejections stay within ``false_rejection_rate``. Each model keeps the ``max_ngrams_per_order``
    most frequent n-grams of each order to bound the broadcast size.
    """
    spark = labelled_df.sparkSession
    limit_arrow_batch_size(spark)
    sample_df = _sample_per_language(labelled_df, max_rows_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for block_slice in block_slices(texts):
                    ngrams, inverse, _ = _distinct_ngrams(texts[block_slice], order)
                    codes = to_list_array(
                        ngrams.ravel().view(np.int32),
                        order * np.arange(len(ngrams) + 1),
                    )
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        codes,
                        np.bincount(inverse),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

    counts_df = (
        sample_df.filter(~col("calibrates"))
        .select("lang", "text")
        .mapInArrow(count_ngrams, "lang string, gram array<int>, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )

    def fit_model(group: pa.Table) -> pa.Table:
        ngrams = (
            pc.list_flatten(group["gram"]).to_numpy().view(np.uint32).reshape(-1, order)
        )
        model = fit_kneser_ney(ngrams, group["n"].to_numpy(), max_ngrams_per_order)
        tables = [table for level in model for table in level]
        hashes = [keys.view(np.int64) for keys, _ in tables]
        log_values = [x for _, x in tables]
        return pa.table(
            {"lang": group["lang"][:1], "hashes": [hashes], "bits": [log_values]}
        )

    schema = "lang string, hashes array<array<long>>, bits array<array<double>>"
    model_table = (
        counts_df.groupBy("lang")
        .applyInArrow(fit_model, schema)
        .toArrow()
        .sort_by("lang")
    )
    models = {
        lang.as_py(): _unpack_model(*arrays)
        for lang, *arrays in zip(*model_table.columns)
    }
    thresholds = _calibrate_thresholds(
        sample_df.filter("calibrates"), order, models, false_rejection_rate
    )
    return LanguageIdentifier(order, models, thresholds)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy``, ``rejected`` and a ``score`` from 0 to 1.

    The score is the language's posterior times a decreasing logistic factor that equals 0.5 at the
    rejection threshold. Ties go to the first language by name. Texts that are null or have no
    letters are labelled ``und`` and rejected, with score 0. If the identifier has no models, every
    text is ``und``, and only those without letters are rejected.
    """
    languages = list(identifier.models)
    entropies = col("_fit.entropies")
    min_entropy = array_min(entropies)
    best_idx = (array_position(entropies, min_entropy) - 1).cast("int")
    thresholds = lit([identifier.thresholds[lang] for lang in languages]).cast(
        "array<double>"
    )
    excess_entropy = min_entropy - get(thresholds, best_idx)
    # Adjacent n-grams overlap, so only about one in every `order` is an independent sample.
    effective_n = col("_fit.characters") / identifier.order
    normalizer = aggregate(
        entropies,
        lit(0.0),
        lambda acc, h: acc + F.pow(2, (min_entropy - h) * effective_n),
    )
    prediction_columns = {
        "lang_pred": coalesce(
            get(lit(languages).cast("array<string>"), best_idx), lit(UNDETERMINED)
        ),
        "cross_entropy": min_entropy,
        "rejected": coalesce(excess_entropy > 0, col("_fit.characters") == 0),
        "score": coalesce(1 / (normalizer * (1 + F.pow(4, excess_entropy))), lit(0.0)),
    }
    scored_df = _with_entropies(
        docs, identifier.order, list(identifier.models.values())
    )
    return scored_df.withColumns(prediction_columns).drop("_fit")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    identifier = fit_language_identifier(docs.filter(~col("held_out")))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def fit_kneser_ney(
    ngrams: np.ndarray, counts: np.ndarray, max_ngrams: int
) -> CharacterModel:
    """Fit a Kneser-Ney model to the counts of distinct n-grams, given as rows of code points.

    Lower orders use continuation counts (the number of distinct preceding characters). Each order's
    discount is estimated from its n-grams seen once and twice. The full count of a pruned n-gram
    goes to the back-off weight.
    """
    lower_model = []
    lower_log_probs = np.full(len(ngrams), -_UNSEEN_CHARACTER_BITS)
    if ngrams.shape[1] > 1:
        _, first_idx, continuations = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        lower_model = fit_kneser_ney(ngrams[first_idx, 1:], continuations, max_ngrams)
        lower_log_probs = log_probabilities(lower_model, ngrams[:, 1:])

    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    keys = _hash_ngrams(ngrams)
    top_idx = np.lexsort((keys, -counts))[:max_ngrams]
    top_idx = top_idx[np.argsort(keys[top_idx])]
    discounted_counts = np.zeros(len(ngrams))
    discounted_counts[top_idx] = counts[top_idx] - discount

    contexts, context_idx = np.unique(_hash_ngrams(ngrams[:, :-1]), return_inverse=True)
    totals = np.bincount(context_idx, counts)
    backoff = 1 - np.bincount(context_idx, discounted_counts) / totals
    probs = discounted_counts / totals[context_idx] + backoff[context_idx] * np.exp2(
        lower_log_probs
    )
    used_idx = np.unique(context_idx[top_idx])
    level = (keys[top_idx], np.log2(probs[top_idx])), (
        contexts[used_idx],
        np.log2(backoff[used_idx]),
    )
    return [*lower_model, level]


def log_probabilities(model: CharacterModel, ngrams: np.ndarray) -> np.ndarray:
    """Return the base-2 log probability of each n-gram's last character given its context."""
    if not model:
        return np.full(len(ngrams), -_UNSEEN_CHARACTER_BITS)
    ngram_table, context_table = model[-1]
    log_probs, found = _lookup_hashes(ngram_table, _hash_ngrams(ngrams))
    unseen_ngrams = ngrams[~found]
    log_backoff, _ = _lookup_hashes(context_table, _hash_ngrams(unseen_ngrams[:, :-1]))
    log_probs[~found] = log_backoff + log_probabilities(
        model[:-1], unseen_ngrams[:, 1:]
    )
    return log_probs


def _sample_per_language(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the lowest-hash rows of each language, prefiltering by hash to reduce the shuffle."""
    valid_df = labelled_df.filter(col("lang").isNotNull()).withColumn(
        "lang", col("lang").cast("string")
    )
    fractions_df = valid_df.groupBy("lang").agg(
        (_SAMPLE_MARGIN * max_rows / count("*")).alias("_share")
    )
    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**53)) / 2**53
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return store(
        join_lookup(
            valid_df.select("lang", "text", sample_key.alias("draw")),
            store(fractions_df),
            ["lang"],
        )
        .filter((col("draw") < col("_share")) & col("text").isNotNull())
        .withColumn("place", row_number)
        .filter(col("place") <= max_rows)
        .select(
            "lang",
            "text",
            (col("place") % _CALIBRATION_INTERVAL == 0).alias("calibrates"),
        )
    )


def _calibrate_thresholds(
    calibration_df: DataFrame,
    order: int,
    models: Mapping[str, CharacterModel],
    false_rejection_rate: float,
) -> dict[str, float]:
    """Compute each language's rejection threshold.

    Languages without calibration texts default to the cost of an unseen character.
    """
    scored_df = _with_entropies(calibration_df, order, list(models.values())).select(
        "lang", posexplode("_fit.entropies").alias("model", "bits")
    )
    is_same_lang = col("lang") == get(
        lit(list(models)).cast("array<string>"), col("model")
    )
    same_lang_bits = when(is_same_lang, col("bits"))
    other_lang_bits = when(~is_same_lang, col("bits"))
    other_lang_median = coalesce(median(other_lang_bits), lit(_UNSEEN_CHARACTER_BITS))
    midpoint = (median(same_lang_bits) + other_lang_median) / 2
    threshold = greatest(midpoint, percentile(same_lang_bits, 1 - false_rejection_rate))
    thresholds = dict(scored_df.groupBy("model").agg(threshold).collect())
    return {
        lang: thresholds.get(i) or _UNSEEN_CHARACTER_BITS
        for i, lang in enumerate(models)
    }


def _with_entropies(
    docs: DataFrame, order: int, models: Sequence[CharacterModel]
) -> DataFrame:
    """Add ``_fit``: the number of characters scored and, if nonzero, each model's cross-entropy."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

    def score_block(texts: pa.Array) -> pa.Array:
        ngrams, inverse, offsets = _distinct_ngrams(texts, order)
        lengths = np.diff(offsets)
        bits = np.zeros((len(texts), len(broadcast_models.value)))
        for i, model in enumerate(broadcast_models.value):
            bits[:, i] = -segment_sums(
                log_probabilities(model, ngrams).take(inverse), offsets
            )
        is_nonempty = lengths > 0
        entropies = (bits[is_nonempty] / lengths[is_nonempty, None]).ravel()
        return to_struct_array(
            characters=lengths,
            entropies=to_list_array(
                entropies, lengths_to_offsets(is_nonempty * bits.shape[1])
            ),
        )

    schema = "characters long, entropies array<double>"
    text_bytes = text_or_empty().cast("binary")
    scores = map_blocks(
        docs.sparkSession, lambda blocks: map(score_block, blocks), text_bytes, schema
    )
    return docs.withColumn("_fit", scores)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and per-text offsets.

    Whatever follows a run of letters is collapsed to a single space. Combining marks count as part
    of a run, but a text with no letters normalizes to empty.
    """
    decoded = [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
    codes = np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32)
    unique_codes = np.flatnonzero(np.bincount(codes))
    characters = [chr(code) for code in unique_codes]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    translation_table = np.full(unique_codes[-1] + 1, _SPACE, np.uint32)
    lowercase_codes = [ord(character.lower()[0]) for character in characters]
    translation_table[unique_codes] = np.where(
        np.isin(categories, ["L", "M"]), lowercase_codes, _SPACE
    )
    is_letter = np.zeros(len(translation_table), bool)
    is_letter[unique_codes] = categories == "L"

    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in decoded]))
    has_letter = np.repeat(
        np.logical_or.reduceat(is_letter.take(codes[1:]), offsets[:-1]),
        np.diff(offsets),
    )
    codes = translation_table.take(codes)
    is_nonspace = codes != _SPACE
    keep_idx = np.flatnonzero((is_nonspace[1:] | is_nonspace[:-1]) & has_letter)
    return codes[1:].take(keep_idx), np.searchsorted(keep_idx, offsets)


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the one ending at each character, and text offsets."""
    codes, offsets = _normalize_code_points(texts)
    ngrams = np.full((order, len(codes)), _SPACE, np.uint32)
    for lag in range(min(order, len(codes))):
        ngrams[-1 - lag, lag:] = codes[: len(codes) - lag]
        ngrams[
            -1 - lag, concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
        ] = _SPACE
    encoded = pa.array(_hash_ngrams(ngrams.T)).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[inverse] = np.arange(len(inverse))
    return ngrams.T[unique_idx], inverse, offsets


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a multilinear 64-bit hash of each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for codes, multiplier in zip(ngrams.T, generate_hash_seeds(ngrams.shape[1])):
        hashes += codes * (multiplier | np.uint64(1))
    return hashes


def _lookup_hashes(
    table: NgramTable, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value for each query hash (0 if missing) and a mask of the hashes found."""
    hashes, values = table
    indices = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
    found = hashes[indices] == query_hashes
    return np.where(found, values[indices], 0.0), found


def _unpack_model(hashes: pa.ListScalar, log_values: pa.ListScalar) -> CharacterModel:
    tables = [
        (keys.values.to_numpy().view(np.uint64), values.values.to_numpy())
        for keys, values in zip(hashes, log_values)
    ]
    return list(zip(tables[::2], tables[1::2]))
