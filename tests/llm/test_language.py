import zlib
from collections import Counter

import numpy as np
import pytest

from growthledger.llm import language
from growthledger.llm.corpus import read_corpus
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

TRIGRAMS = Counter(zip(*(random_text("counts", 300)[offset:] for offset in range(3))))
LABELLED_ROWS = [
    (n, random_text(n, 60, lang), lang) for n, lang in enumerate(["aa", "bb"] * 30)
]


def to_code_points(ngrams) -> np.ndarray:
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


def interpolated_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 2.0**-16
    backoff_prob = interpolated_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def test_kneser_ney_probabilities_match_recursive_reference():
    model = language.fit_kneser_ney(
        to_code_points(TRIGRAMS), np.array(list(TRIGRAMS.values())), 10**6
    )
    ngrams = [
        *list(TRIGRAMS)[:40],
        tuple("kkk"),
        tuple("zka"),
        tuple("kaz"),
        tuple("zzz"),
    ]
    expected = [interpolated_probability(TRIGRAMS, ngram) for ngram in ngrams]
    assert 2 ** language.log_probabilities(
        model, to_code_points(ngrams)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [10**6, 8])
@pytest.mark.parametrize("context", ["ka", "zk", "zz"])
def test_probabilities_sum_to_one_even_after_pruning(max_grams, context):
    model = language.fit_kneser_ney(
        to_code_points(TRIGRAMS), np.array(list(TRIGRAMS.values())), max_grams
    )
    ngrams = to_code_points(context + chr(code) for code in range(2**16))
    assert np.exp2(language.log_probabilities(model, ngrams)).sum() == pytest.approx(1)


def test_held_out_sample_documents_are_identified_and_accepted(spark, sample_dir):
    labels = collect_by_id(read_corpus(spark, sample_dir), "lang")
    rows = language.language_predictions(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir):
    rows = [
        (n, text, "secret" if zlib.crc32(b"%d" % n) % 3 == 1 else lang)
        for n, text, lang in LABELLED_ROWS
    ]
    predictions_df = language.language_predictions(
        spark, corpus_dir(documents(spark, rows))
    )
    assert collect_by_id(predictions_df, "lang_pred") == {
        n: lang for n, _, lang in LABELLED_ROWS
    }


def test_unknown_languages_and_noise_are_rejected(spark):
    identifier = language.fit_language_identifier(
        documents(spark, LABELLED_ROWS), max_rows_per_language=20
    )
    texts = [
        random_text("new", 40).upper(),
        random_text("new", 2, "bb"),
        random_text("new", 40, "cc"),
        "tkmr aeuo " * 9,
    ]
    predictions_df = language.identify_languages(
        documents(spark, enumerate(texts)), identifier
    )
    actual = collect_by_id(predictions_df, "lang_pred", "rejected", "score")
    assert [actual[n][:2] for n in (0, 1)] == [("aa", False), ("bb", False)] and actual[
        0
    ][2] > 0.9
    assert all(actual[n][1] and actual[n][2] < 0.5 for n in (2, 3))


def test_only_texts_without_letters_are_undetermined(spark, many_tasks):
    docs_df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (20, "́"), *LABELLED_ROWS])
    )
    rows = language.identify_languages(
        docs_df, language.fit_language_identifier(docs_df)
    ).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (("aa", "bb") if has_letters else ("und",))
            and row.note == "extra"
        )
        assert has_letters or (row.rejected and row.score == 0)


@pytest.mark.parametrize("rows", [[], [(1, "words", None), (2, "123", "aa")]])
def test_all_texts_are_undetermined_without_training_data(spark, rows):
    docs_df = documents(spark, rows)
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_identifier(docs_df)
    )
    assert collect_by_id(predictions_df, "lang_pred", "rejected") == {
        n: ("und", n == 2) for n, _, _ in rows
    }
