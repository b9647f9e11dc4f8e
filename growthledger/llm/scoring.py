"""Text scoring with a context-tree byte model, and a word unigram model as a baseline.

Both models sum over a text's *keys*: its byte n-grams and its words. The first pass counts every
key in the corpus, the counts are converted to a log probability per key, and a second pass sums
these per text. The most frequent keys are broadcast, which also keeps hot keys out of the shuffle.
The rest are joined, so no count is pruned and the scores do not depend on the broadcast threshold.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from growthledger.llm import blocks
from growthledger.llm.context_tree import SUBTREE_DEPTH, byte_log_probabilities
from growthledger.llm.corpus import in_fold, read_corpus, text_or_empty
from growthledger.llm.shuffles import join_skewed_with_counts, store, materialize_result

# This byte never occurs in UTF-8. It terminates every text and pads the context before its start.
END_BYTE = 0xFF
MAX_DEPTH = 6
SMOOTHING = 0.1
# Word keys are negative, so they cannot collide with n-gram keys.
_SIGN_BIT = np.int64(-(2**63))
_END_WORD_KEY = -1
_SENTINEL_KEY = 2**63 - 1
_BLOCKS_PER_MERGE = 12


def score_texts(
    docs: DataFrame, depth: int = 4, broadcast_keys: int = 1_500_000
) -> DataFrame:
    """Score every ``text``, training on the rows whose ``held_out`` is false or null.

    Each text is normalized by lowercasing A to Z, joining its words with single spaces and adding
    an end marker. A null or empty text is just the end marker. Duplicate rows are all counted.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words plus end marker),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    the unigram model), ``score`` (log10 probability under context trees ``depth`` bytes deep) and
    ``bits_per_byte``. With no training data, every byte has probability 1/256.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    texts = docs.select(
        "doc_id",
        col("held_out").eqNullSafe(True).alias("held_out"),
        text_or_empty().cast("binary").alias("text"),
    )
    counts = store(_count_keys(texts, depth))
    word_counts = counts.filter(col("key") < 0)
    train_count = col("trained")
    train_tokens, vocab_size = word_counts.select(
        zeroifnull(F.sum(train_count)), count_if(train_count > 0)
    ).first()
    unigram_log_prob = log10(
        (train_count + SMOOTHING) / (train_tokens + SMOOTHING * (vocab_size + 1))
    )
    word_log_probs = word_counts.select(
        "key", "seen", unigram_log_prob.alias("value"), (train_count > 0).alias("known")
    )
    byte_log_probs = materialize_result(
        byte_log_probabilities, counts.filter(col("key") >= 0), depth
    )
    log_probs = word_log_probs.unionByName(
        byte_log_probs.withColumn("known", lit(False))
    )

    is_common = col("seen") >= _common_key_threshold(counts, broadcast_keys)
    partial_scores = store(_sum_common_keys(texts, log_probs.filter(is_common), depth))
    rare_keys = partial_scores.select("row", explode("rare").alias("key"))
    rare_sums = (
        join_skewed_with_counts(
            rare_keys, log_probs.filter(~is_common), ["key"], "seen"
        )
        .groupBy("row")
        .agg(
            count_if("known").alias("rare_known"),
            F.sum(when(col("key") < 0, col("value"))).alias("rare_words"),
            F.sum(when(col("key") >= 0, col("value"))).alias("rare_bytes"),
        )
    )
    score = col("bytes") + zeroifnull("rare_bytes")
    return partial_scores.join(rare_sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("words") + zeroifnull("rare_words")).alias("base_score"),
        score.alias("score"),
        (-score / log10(lit(2)) / col("n_bytes")).alias("bits_per_byte"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, training on 90% of the corpus and holding out the rest."""
    return score_texts(
        read_corpus(spark, data_dir).withColumn("held_out", in_fold(10, 0))
    )


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of each text's words and end marker, and the per-text offsets."""
    words = blocks.hash_words(texts)
    keys = np.insert(
        words.hashes.view(np.int64) | _SIGN_BIT, words.bounds[1:], _END_WORD_KEY
    )
    return keys, words.bounds + np.arange(len(words.bounds))


def _byte_keys(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the normalized texts, and the per-text offsets."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    streams = [b" ".join(raw.lower().split()) + bytes([END_BYTE]) for raw in raw_texts]
    lengths = np.array([len(stream) for stream in streams])
    offsets = blocks.lengths_to_offsets(lengths)
    padding = bytes([END_BYTE]) * 7
    padded = padding + padding.join(streams)
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    starts = offsets[:-1] + 7 * np.arange(len(streams))
    keys = np.concatenate(
        [byte_windows[start : start + n] for start, n in zip(starts, lengths)],
        dtype="i8",
    )
    keys &= 256 ** (depth + 1) - 1
    return keys, offsets


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Count each key's occurrences in all texts (``seen``) and in training texts (``trained``)."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for held_out in (False, True):
                fold = batch["text"].filter(np.asarray(batch["held_out"]) == held_out)
                for block_slice in blocks.block_slices(fold):
                    keys = [
                        _word_keys(fold[block_slice])[0],
                        _byte_keys(fold[block_slice], depth)[0],
                    ]
                    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                    yield pa.table(
                        {
                            "key": keys,
                            "seen": counts,
                            "trained": counts * (not held_out),
                        }
                    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counts = count_blocks(batches)
        while chunk := list(islice(block_counts, _BLOCKS_PER_MERGE)):
            groups = pa.concat_tables(chunk).group_by("key", use_threads=False)
            yield from groups.aggregate(
                [("seen", "sum"), ("trained", "sum")]
            ).to_batches()

    blocks.limit_arrow_batch_size(texts.sparkSession)
    return (
        texts.select("held_out", "text")
        .mapInArrow(count_partition, "key long, seen_sum long, trained_sum long")
        .groupBy("key")
        .agg(F.sum("seen_sum").alias("seen"), F.sum("trained_sum").alias("trained"))
    )


def _common_key_threshold(counts: DataFrame, limit: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``limit`` keys."""
    histogram = counts.groupBy(length(F.bin("seen"))).count().collect()
    for bit_length, num_keys in sorted(histogram, reverse=True):
        if (limit := limit - num_keys) < 0:
            return 2**bit_length
    return 1


def _sum_common_keys(texts: DataFrame, common_keys: DataFrame, depth: int) -> DataFrame:
    """Assign row ids, sum each text's common-key log probabilities, and list its ``rare`` keys."""
    table = common_keys.select("key", "value", "known").toArrow().sort_by("key")
    columns = [
        np.append(column, sentinel)
        for column, sentinel in zip(table.columns, (_SENTINEL_KEY, 0.0, False))
    ]
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(columns)
    # Pack the text index into the n-gram key's spare bits so that it is preserved by the sort.
    text_bits = 63 - 8 * (depth + 1)

    def score_block(block: pa.Array) -> pa.Array:
        keys, log_probs, is_known = broadcast_lookup.value
        (words, word_offsets), (ngrams, ngram_offsets) = _word_keys(block), _byte_keys(
            block, depth
        )
        order = np.argsort(words)
        words = _KeyMatches(
            keys, words[order], blocks.offsets_to_segment_ids(word_offsets)[order]
        )
        packed_keys = np.sort(
            ngrams << text_bits | blocks.offsets_to_segment_ids(ngram_offsets)
        )
        ngrams = _KeyMatches(
            keys, packed_keys >> text_bits, packed_keys & (2**text_bits - 1)
        )
        return blocks.to_struct_array(
            n_tokens=np.diff(word_offsets),
            n_bytes=np.diff(ngram_offsets),
            known=words.sums(is_known).astype(np.int64),
            words=words.sums(log_probs),
            bytes=ngrams.sums(log_probs),
            rare_words=words.missing(),
            rare_grams=ngrams.missing(),
        )

    def score_blocks(block_stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in block_stream:
            for start in range(0, len(block), 2**text_bits):
                yield score_block(block[start : start + 2**text_bits])

    schema = (
        "n_tokens long, n_bytes long, known long, words double, bytes double, "
        "rare_words array<long>, rare_grams array<long>"
    )
    sums = blocks.map_blocks(texts.sparkSession, score_blocks, col("text"), schema)
    return (
        texts.select("doc_id", "held_out", sums.alias("sums"))
        .select(
            monotonically_increasing_id().alias("row"), "doc_id", "held_out", "sums.*"
        )
        .withColumn("rare", concat("rare_words", "rare_grams"))
        .drop("rare_words", "rare_grams")
    )


class _KeyMatches:
    """Matches of sorted keys against a sorted lookup table; ``text_ids`` gives each key's text.

    Missing keys map to the table's last entry, a sentinel. Sorting first means each distinct key is
    looked up once and memory is read sequentially, which is several times faster than hashing.
    """

    def __init__(self, table: np.ndarray, keys: np.ndarray, text_ids: np.ndarray):
        self._keys, self._owner = keys, text_ids
        self._firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self._repeats = np.diff(self._firsts, append=len(keys))
        indices = table.searchsorted(unique_keys := keys[self._firsts])
        self._places = np.where(table[indices] == unique_keys, indices, -1)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum a lookup table column over each text's keys."""
        return np.bincount(self._owner, np.repeat(values[self._places], self._repeats))

    def missing(self) -> pa.Array:
        """Return each text's keys that are missing from the lookup table."""
        indices = blocks.concat_ranges(
            self._firsts[self._places < 0], self._repeats[self._places < 0]
        )
        counts = np.bincount(self._owner[indices], minlength=self._owner.max() + 1)
        return blocks.to_list_array(
            self._keys[indices[np.argsort(self._owner[indices])]],
            blocks.lengths_to_offsets(counts),
        )
