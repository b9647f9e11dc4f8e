from collections import Counter

import pytest

from growthledger.llm.mixing import (
    allocate_mix,
    assign_cyclic_weights,
    mix_documents,
    source_mix,
)
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows

SOURCES = ["hot", "hot", "hot", "hot", "Zed", "abc", "é", None, "mid", "mid"]
SKEWED_ROWS = [
    (n, random_text(n, 5 + n % 30), "aa", SOURCES[n % 10]) for n in range(300)
]


def expected_mix_targets(rows) -> dict:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if targets[name] > 2 * sizes[name]
            }
        ):
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize("rows", [SKEWED_ROWS, edge_case_rows(), []])
def test_source_allocations_match_redistributed_targets(
    spark, corpus_dir, many_tasks, rows
):
    mix = source_mix(spark, corpus_dir(documents(spark, rows))).collect()
    targets = expected_mix_targets(rows)
    allocated = Counter()
    assert len(mix) == len(rows)
    for row in mix:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        allocated[row.source] += row.taken
    assert all(abs(allocated[name] - target) <= 0.5 for name, target in targets.items())


def test_duplicate_rows_at_budget_cutoff_are_allocated_individually(spark):
    df = spark.createDataFrame(
        [(1, "a", 10)] * 10, "doc_id long, source string, size long"
    )
    allocated_df = allocate_mix(df, assign_cyclic_weights(df), share=0.35)
    assert_rows(
        allocated_df.select("copies", "extra"), [(1, 0)] * 3 + [(0, 5)] + [(0, 0)] * 6
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, SKEWED_ROWS)
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("mid", 0.0)], "source string, weight double"
    )
    baseline = sorted(collect_rows(mix_documents(docs_df, weights_df, share=0.1)))
    assert {source for _, _, _, source, _ in baseline} == {"hot"}
    assert (
        sorted(
            collect_rows(mix_documents(docs_df.repartition(7), weights_df, share=0.1))
        )
        == baseline
    )
    assert (
        sorted(collect_rows(mix_documents(docs_df, weights_df, share=0.1, seed=1)))
        != baseline
    )


def test_mixed_documents_match_word_budget(spark):
    rows = [(doc_id + 100, *rest) for doc_id, *rest in SKEWED_ROWS] + edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixed_rows = mix_documents(docs_df, assign_cyclic_weights(docs_df)).collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
        assert row.note == "extra" and row.epoch in (0, 1)
        assert any(
            x[0] == row.doc_id and (x[1] or "").startswith(row.text or "") for x in rows
        )
    assert all(
        abs(word_counts[name] - target) <= 0.5
        for name, target in expected_mix_targets(rows).items()
    )
