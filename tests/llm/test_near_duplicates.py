import random
from itertools import combinations

import numpy as np
import pytest

from growthledger.llm.blocks import lengths_to_offsets, generate_hash_seeds
from growthledger.llm.components import EDGE_SCHEMA, connected_components
from growthledger.llm.corpus import read_corpus
from growthledger.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    near_duplicate_components,
)
from growthledger.llm.sketching import sketch_sets
from tests.llm.support import (
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows


def brute_force_clusters(rows, threshold_pct):
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (split_words(text, lower=True) for _, text, *_ in rows)
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_pct * len(
            left | right
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, *_), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


@pytest.mark.parametrize("common, apart", [(1, 1), (8, 1), (400, 300)])
def test_sketches_are_dense_and_estimate_jaccard_similarity(common, apart):
    hashes = generate_hash_seeds(400 * (common + 2 * apart)).reshape(400, -1)
    offsets = lengths_to_offsets(np.full(400, common + apart))
    left, right = (
        sketch_sets(x.ravel(), offsets, 64)
        for x in (hashes[:, apart:], hashes[:, :-apart])
    )
    similarity = common / (common + 2 * apart)
    estimates = (left == right).mean(axis=1)
    assert left.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.var() < 1.15 * similarity * (1 - similarity) / 64


def test_connected_components_on_path_and_star_graphs(spark, many_tasks):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 800)),
        (2000, 1000),
        (7, 7),
    ]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in (*range(501, 800), 999)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA).repartition(5)
    )
    assert_rows(components_df, [*expected, (2000, 1000)])


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(collect_rows(read_corpus(spark, sample_dir)), 85)
    assert_rows(near_duplicate_components(spark, sample_dir), expected)


def test_tiled_comparison_preserves_clusters_near_threshold(spark):
    rng = random.Random(2)
    base_text = random_text("family", 150)
    rows = [
        (n, replace_words(base_text, rng.sample(range(0, 150, 10), 4)))
        for n in range(120)
    ]
    expected = list(brute_force_clusters(rows, 85))
    assert 3 < len({row[2] for row in expected}) < 60
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), 0.85, block_shingles=4_000
    )
    assert_rows(clusters_df.drop("text_md5"), expected)


def boundary_rows():
    words = random_text("boundary", 24).split()
    other = random_text("other boundary", 24).split()
    texts = [
        words,
        words[:21],
        other,
        other[:20],
        ["ONE"],
        ["É"],
        ["é"],
        ["a", "b"],
        ["A\tb"],
    ]
    return [(20 + n, " ".join(text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize("rows", [edge_case_rows() + boundary_rows(), []])
def test_edge_cases_and_threshold_boundary_match_brute_force(
    spark, corpus_dir, many_tasks, rows
):
    data_dir = corpus_dir(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        near_duplicate_components(spark, data_dir), brute_force_clusters(rows, 85)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    base_text = random_text("group", 100)
    retained_rows = [
        (2, base_text),
        (5, "other words"),
        (6, None),
        (6, None),
        (7, ""),
        (None, "alone"),
    ]
    duplicate_rows = [
        (2, base_text),
        (3, replace_words(base_text, [50])),
        (None, base_text),
        (9, "OTHER  words"),
        (9, base_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + retained_rows))
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text", "note"),
        [(*row, "extra") for row in retained_rows],
    )
