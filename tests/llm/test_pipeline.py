import numpy as np
import pytest

import corpus_pipeline
from growthledger.llm import bpe
from tests.llm.support import (
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_pipeline_applies_every_stage(spark, corpus_dir):
    clean_texts = {n: random_text(n, 150, "bb" if n % 2 else "aa") for n in range(40)}
    unique_text = random_text("own", 100)
    duplicate_span = " ".join(clean_texts[4].split()[20:90])
    rows = [(n, text, "bb" if n % 2 else "aa") for n, text in clean_texts.items()]
    rows += [(50, random_text(50, 80, "cc"), None), (51, "12 34"), (52, clean_texts[0])]
    rows += [
        (53, replace_words(clean_texts[2], [30, 90])),
        (54, f"{unique_text} {duplicate_span}"),
    ]
    encoded = corpus_pipeline.run(spark, corpus_dir(documents(spark, rows))).collect()

    expected_texts = clean_texts | {54: unique_text}
    decode_table = bpe.build_decode_table(bpe.load_ranks())
    texts = [
        bpe.decode(np.frombuffer(row.token_ids, "<u4"), decode_table).decode()
        for row in encoded
    ]
    assert {row.doc_id for row in encoded} == set(expected_texts)
    assert all(
        expected_texts[row.doc_id].startswith(text) for row, text in zip(encoded, texts)
    )
    assert all(row.round_trip for row in encoded)
    assert len(split_words(" ".join(texts))) == 1.5 * len(
        split_words(" ".join(expected_texts.values()))
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage, rows):
    result_df = stage(spark, with_conflicting_columns(documents(spark, rows)), "unused")
    assert result_df.columns == COLUMNS or (name, stage) == corpus_pipeline.STAGES[-1]
    assert (6 in {row.doc_id for row in result_df.collect()}) == bool(rows)
