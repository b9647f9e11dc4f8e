import duckdb
import pytest

from growthledger.catalog import load_equivalent_sql
from growthledger.llm.corpus import read_corpus
from growthledger.llm.quality import (
    quality_verdicts,
    remove_frequent_lines,
    with_text_statistics,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, get_physical_plan

FOOTERS = [
    "Subscribe to our letter!",
    "SUBSCRIBE  to our letter",
    "- subscribe, to our letter -",
]
BOILERPLATE_ROWS = [
    *[
        (n, f"{random_text(n, 30)}\n\n{FOOTERS[n % 3]}\n---", "aa", "shop")
        for n in range(6)
    ],
    *[
        (10 + n, f"{random_text(-n, 30)}\n{FOOTERS[0]}\n---", "aa", "blog")
        for n in range(5)
    ],
    *[(20 + n, random_text("copied", 30), "aa", None) for n in range(9)],
    (30, f"{FOOTERS[0]}\nshort\n{FOOTERS[1]}", "aa", "shop"),
]


def assert_verdicts_match_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_corpus(spark, data_dir).toArrow())
        expected = connection.execute(load_equivalent_sql(quality_verdicts)).fetchall()
    verdicts_df = quality_verdicts(spark, data_dir)
    assert_rows(verdicts_df, expected)
    assert "Python" not in get_physical_plan(verdicts_df)


def test_sample_verdicts_match_sql(spark, sample_dir):
    assert_verdicts_match_sql(spark, sample_dir)


@pytest.mark.parametrize("rows", [BOILERPLATE_ROWS + edge_case_rows(), []])
def test_edge_case_verdicts_match_sql(spark, corpus_dir, many_tasks, rows):
    assert_verdicts_match_sql(
        spark, corpus_dir(with_conflicting_columns(documents(spark, rows)))
    )


def test_overlapping_repeats_count_each_word_once(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e f x a b c d e f y",
        "a b c d e A b c d e",
    ]
    actual = collect_by_id(
        with_text_statistics(documents(spark, enumerate(texts))), "n_repeat_words"
    )
    assert actual == {0: 0, 1: 6, 2: 12, 3: 0}


def test_removes_frequent_lines_per_host(spark):
    cleaned_df = remove_frequent_lines(
        documents(spark, [*BOILERPLATE_ROWS, (31, None)])
    )
    actual = collect_by_id(cleaned_df, "clean_text", "n_removed_lines", "depleted")
    assert all(
        actual[n] == (f"{random_text(n, 30)}\n\n---", 1, False) for n in range(6)
    )
    assert all(
        actual[doc_id] == (text, 0, False)
        for doc_id, text, _, _ in BOILERPLATE_ROWS[6:-1]
    )
    assert actual[30] == ("short", 2, True) and actual[31] == ("", 0, False)


def test_line_frequency_threshold_scales_with_host_size(spark):
    extra_rows = [
        (100 + n, random_text(f"other{n}", 20), "aa", "shop") for n in range(20)
    ]
    cleaned_df = remove_frequent_lines(
        documents(spark, BOILERPLATE_ROWS + extra_rows), max_share=0.3
    )
    assert set(collect_by_id(cleaned_df, "n_removed_lines").values()) == {0}
