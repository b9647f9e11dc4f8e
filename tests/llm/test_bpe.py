from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from growthledger.llm import bpe
from growthledger.llm.corpus import read_corpus
from tests.llm.support import documents, edge_case_rows, with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *" \n\t  \x1c\x85",
    " ",
    "'s",
    "'",
    "ll",
    "the",
    "É",
    "42",
    "…",
    "漢",
    "🙂",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.TreeEncoder(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(data: bytes, ranks: dict) -> list[int]:
    tokens = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[token] for token in tokens]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab"),
    st.text("ab"),
)
def test_join_matches_encoding_of_concatenation_for_any_vocabulary(merges, left, right):
    ranks = BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(merges)}
    encoder = bpe.TreeEncoder(ranks)
    joined = encoder.join(encoder.reduce(left.encode()), encoder.reduce(right.encode()))
    assert list(map(ord, joined)) == reference_bpe_encode(
        (left + right).encode(), ranks
    )


def test_appending_one_byte_can_change_all_previous_tokens():
    data = bytes(range(1, 42))
    ranks = BYTE_RANKS | {data[i : i + 2]: 400 - i for i in range(40)}
    encoder = bpe.TreeEncoder(ranks)
    left = encoder.reduce(data[:-1])
    joined = encoder.join(left, encoder.reduce(data[-1:]))
    assert list(map(ord, joined)) == reference_bpe_encode(data, ranks) and not set(
        left
    ) & set(joined)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25), st.sampled_from([1, 1, 1, 700])
)
def test_encode_matches_tiktoken(encoder, library, fragments, repeats):
    text = "".join(fragments) * repeats
    assert list(map(ord, encoder.encode(text))) == library.encode_ordinary(text)


def expected_digests(reference_encoder, rows):
    for doc_id, text, *_ in rows:
        ids = np.array(reference_encoder.encode_ordinary(text or ""), "<u4")
        yield doc_id, len(ids), sha256(ids).hexdigest(), sha256(
            (text or "").encode()
        ).hexdigest()


def test_sample_corpus_round_trip(spark, sample_dir, library):
    rows = collect_rows(read_corpus(spark, sample_dir))
    assert_rows(
        bpe.token_round_trip(spark, sample_dir), expected_digests(library, rows)
    )


@pytest.mark.parametrize("rows", [[*edge_case_rows(), (20, "a" * 20_001)], []])
def test_edge_case_rows_round_trip(spark, corpus_dir, library, rows):
    data_dir = corpus_dir(with_conflicting_columns(documents(spark, rows)))
    assert_rows(bpe.token_round_trip(spark, data_dir), expected_digests(library, rows))


def test_decodes_token_ids_read_from_parquet(spark, tmp_path, ranks):
    bpe.encode_texts(documents(spark, edge_case_rows()), ranks).write.parquet(
        str(tmp_path / "ids")
    )
    decoded = bpe.decode_tokens(spark.read.parquet(str(tmp_path / "ids")), ranks)
    expected = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows(decoded.select("doc_id", "decoded"), expected)


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    encoded = spark.createDataFrame([(None,)], "token_ids binary")
    assert collect_rows(bpe.decode_tokens(encoded, BYTE_RANKS)) == [(None, b"")]
    for unknown_id in (256, 301):
        with pytest.raises(IndexError):
            bpe.decode(
                np.array([unknown_id]),
                bpe.build_decode_table(BYTE_RANKS | {b"ab": 300}),
            )


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="no token"):
        bpe.encode_texts(documents(spark, []), {b"a": 0})
