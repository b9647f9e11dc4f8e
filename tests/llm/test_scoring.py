import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from growthledger.llm.scoring import language_model_scores, score_texts
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows


def bit_contexts(text, depth):
    """Yield (tree key, context, bit) for each bit of the normalized text.

    The tree key is the preceding bits of the current byte. The context is the
    previous ``depth`` bytes, most recent first.
    """
    stream = (
        b"\xff" * depth + " ".join(split_words(text, lower=True)).encode() + b"\xff"
    )
    for pos in range(depth, len(stream)):
        bits = f"{stream[pos]:08b}"
        yield from (
            (bits[:n], stream[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def weighted_log(events) -> float:
    """Compute the reference context tree weighting (CTW) log probability of (context, bit) events."""
    counts = [0, 0]
    kt_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in events:
        kt_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return kt_log_prob
    return np.logaddexp(
        kt_log_prob, sum(map(weighted_log, children.values()))
    ) - math.log(2)


@pytest.mark.parametrize("depth, broadcast_keys", [(4, 10**6), (2, 30), (6, 0)])
def test_scores_match_ctw_log_probability_ratios(spark, depth, broadcast_keys):
    texts = [
        random_text(0, 25),
        "Kaka  KAKA\nkaka é",
        "",
        random_text(1, 6),
        "unseen Ünï",
        None,
    ]
    trees = defaultdict(list)
    for tree_key, *event in (
        step for text in texts[:3] for step in bit_contexts(text, depth)
    ):
        trees[tree_key].append(event)
    expected = {
        n: sum(
            weighted_log([*trees[tree_key], event]) - weighted_log(trees[tree_key])
            for tree_key, *event in bit_contexts(text, depth)
        )
        / math.log(10)
        for n, text in enumerate(texts)
    }
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "held_out", col("doc_id") >= 3
    )
    assert collect_by_id(
        score_texts(docs_df, depth, broadcast_keys), "score"
    ) == pytest.approx(expected)


def expected_unigram_scores(rows):
    held_out_flags = [
        n is not None and zlib.crc32(b"%d" % n) % 10 == 0 for n, *_ in rows
    ]
    token_lists = [[*split_words(text, lower=True), None] for _, text, *_ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(token_lists, held_out_flags)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    for (doc_id, *_), held_out, tokens in zip(rows, held_out_flags, token_lists):
        base_score = sum(
            math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for x in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            x in counts for x in tokens
        ), total, base_score


BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]
PLAIN_ROWS = [(100 + n, random_text(n, 40)) for n in range(60)]


@pytest.mark.parametrize("rows", [edge_case_rows() + PLAIN_ROWS, []])
def test_unigram_baseline_matches_reference(spark, corpus_dir, rows):
    scores_df = language_model_scores(
        spark, corpus_dir(with_conflicting_columns(documents(spark, rows)))
    )
    assert_rows(scores_df.select(BASE_COLUMNS), expected_unigram_scores(rows))


def test_unigram_baseline_matches_reference_above_broadcast_limit(spark, many_tasks):
    held_out_ids = [row[0] for row in expected_unigram_scores(PLAIN_ROWS) if row[1]]
    docs_df = documents(spark, PLAIN_ROWS).withColumn(
        "held_out", col("doc_id").isin(held_out_ids)
    )
    assert_rows(
        score_texts(docs_df, broadcast_keys=500).select(BASE_COLUMNS),
        expected_unigram_scores(PLAIN_ROWS),
    )


def test_held_out_prose_has_lower_bits_per_byte_than_foreign_text(spark):
    rows = [
        *PLAIN_ROWS,
        (1, random_text("new", 50)),
        (2, random_text("new", 50)[::-1]),
        (3, random_text("new", 50, "bb")),
    ]
    docs_df = documents(spark, rows).withColumn("held_out", col("doc_id") < 100)
    bits_per_byte = collect_by_id(score_texts(docs_df), "bits_per_byte")
    assert bits_per_byte[1] < 2.5 < bits_per_byte[2] < bits_per_byte[3]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs_df = documents(spark, [(1, "some words")]).withColumn("held_out", lit(True))
    assert_rows(score_texts(docs_df).select("n_known", "bits_per_byte"), [(0, 8.0)])
