import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from growthledger.llm import blocks
from tests.llm.support import split_words

TEXTS = st.lists(st.text("aAbé\x00 \n\t\x1c", max_size=60), min_size=1, max_size=8)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    result = blocks.hash_words(pa.array(["skipped", *texts])[1:])
    words = [split_words(text, lower=True) for text in texts]
    assert np.diff(result.bounds).tolist() == [len(doc_words) for doc_words in words]
    assert_one_to_one(sum(words, []), result.hashes)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    hashes, offsets = blocks.hash_shingles(blocks.hash_words(pa.array(texts)), width)
    shingles = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in (split_words(text, lower=True) for text in texts)
    ]
    assert np.diff(offsets).tolist() == [len(doc_shingles) for doc_shingles in shingles]
    assert_one_to_one(sum(shingles, []), hashes)


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert_one_to_one(words, blocks.hash_words(pa.array([" ".join(words)])).hashes)


def test_block_slices_cover_all_values_without_splitting_any():
    texts = pa.array(
        ["", "x" * 3 * blocks.BLOCK_BYTES, "a", "", "b" * blocks.BLOCK_BYTES, "c"]
    )
    chunks = [texts[block_slice] for block_slice in blocks.block_slices(texts)]
    assert len(chunks) == 3 and pa.concat_arrays(chunks) == texts
    assert blocks.block_slices(texts[:0]) == []
