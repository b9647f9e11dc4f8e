"""Byte-level BPE encoding and decoding as a tree reduction.

Token sequences form a monoid: joining the encodings of two strings gives the encoding of their
concatenation. A string can therefore be encoded by encoding its halves and joining the results.

The join relies on one invariant. Two tokens are *compatible* if re-encoding their bytes gives the
same two tokens. A sequence is the encoding of its bytes if and only if all adjacent pairs are
compatible, because the first merge across any boundary would also happen in that pair alone. The
join therefore re-encodes a window around the boundary and expands it until both edges are
compatible with the tokens outside, which guarantees that those tokens are unchanged.

Token ids are stored as little-endian unsigned 32-bit integers, ready to be memory-mapped.
"""

import base64
import os
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2

from growthledger.llm.blocks import map_blocks, buffers, to_struct_array
from growthledger.llm.corpus import read_corpus, text_or_empty

# A string whose code points are token ids: smaller than a tuple, and faster to slice and hash.
Tokens = str

# Pre-tokenization pattern. BPE merges apply only within each matched piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Whitespace after a non-whitespace character always starts a new piece, regardless of context.
_SAFE_SPLIT_PATTERN = r"(?<=\S)\s"
_LEAF_CHARS = 4_096
_LEAF_TOKENS = 4_096
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_LENGTH = 48
_ID_BYTES = 4


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` rank file; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    ranks_file = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    entries = (line.split() for line in ranks_file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``token_ids`` (packed) and ``n_tokens``. Null or empty text produces no tokens.

    Strings that look like special tokens are encoded as ordinary text.
    """
    broadcast_ranks = _broadcast_vocabulary(docs.sparkSession, ranks)

    def encode(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_blocks(blocks, broadcast_ranks.value)

    ids = map_blocks(
        docs.sparkSession, encode, text_or_empty().cast("binary"), "binary"
    )
    return _with_token_ids(docs, ids)


def decode_tokens(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null ids produce empty bytes.

    An out-of-vocabulary id fails the job.
    """
    broadcast_ranks = _broadcast_vocabulary(encoded_df.sparkSession, ranks)

    def decode_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = build_decode_table(broadcast_ranks.value)
        return (_decode_block(block, decode_table) for block in blocks)

    ids = coalesce("token_ids", lit(b""))
    return encoded_df.withColumn(
        "decoded", map_blocks(encoded_df.sparkSession, decode_blocks, ids, "binary")
    )


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_tokens` to use one Python worker per task."""
    broadcast_ranks = _broadcast_vocabulary(docs.sparkSession, ranks)

    def round_trip_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = build_decode_table(broadcast_ranks.value)
        for ids in _encode_blocks(blocks, broadcast_ranks.value):
            yield to_struct_array(ids=ids, decoded=_decode_block(ids, decode_table))

    texts = text_or_empty().cast("binary")
    round_trip = map_blocks(
        docs.sparkSession, round_trip_blocks, texts, "ids binary, decoded binary"
    )
    encoded_df = _with_token_ids(docs.withColumn("_trip", round_trip), col("_trip.ids"))
    return encoded_df.withColumn("decoded", col("_trip.decoded")).drop("_trip")


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    return encode_and_decode(
        read_corpus(spark, data_dir), load_ranks(ranks_path)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_token_ids(tokens: Tokens) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return tokens.encode("utf-32-le", "surrogatepass")


def build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build a lookup array of token bytes indexed by id, with null for unused ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
        pa.large_binary(),
    )


def decode(ids: np.ndarray, decode_table: pa.Array) -> bytes:
    """Decode token ids to bytes, recursively splitting long sequences in half."""
    if len(ids) > _LEAF_TOKENS:
        mid = len(ids) // 2
        return decode(ids[:mid], decode_table) + decode(ids[mid:], decode_table)
    tokens = decode_table.take(ids)
    if tokens.null_count:
        raise IndexError("A token id is not in the vocabulary")
    return buffers(tokens)[0].tobytes()


def _broadcast_vocabulary(spark: SparkSession, ranks: Mapping[bytes, int]) -> Broadcast:
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"The vocabulary has no token for the bytes {missing}")
    return spark.sparkContext.broadcast(dict(ranks))


def _with_token_ids(docs: DataFrame, ids: Column) -> DataFrame:
    n_tokens = (octet_length("token_ids") / _ID_BYTES).cast("long")
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", n_tokens)


def _encode_blocks(
    blocks: Iterator[pa.Array], ranks: Mapping[bytes, int]
) -> Iterator[pa.Array]:
    encoder = TreeEncoder(ranks)
    for block in blocks:
        texts = (raw.decode(errors="replace") for raw in block.to_pylist())
        yield pa.array(
            [pack_token_ids(encoder.encode(text)) for text in texts], pa.binary()
        )
    encoder.forget()


def _decode_block(block: pa.Array, decode_table: pa.Array) -> pa.Array:
    sequences = (np.frombuffer(raw, "<u4") for raw in block.to_pylist())
    return pa.array([decode(ids, decode_table) for ids in sequences], pa.binary())


class TreeEncoder:
    """Divide-and-conquer BPE encoder. Short subtrees recur, so their results are cached."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._spelling = {chr(rank): token for token, rank in ranks.items()}.__getitem__
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._next_cut = regex.compile(_SAFE_SPLIT_PATTERN).search
        self._words = _BoundedCache(self._encode_word)
        self._subtrees = _BoundedCache(self.reduce)
        self._windows = _BoundedCache(self._encode_window)

    def encode(self, text: str) -> Tokens:
        """Encode text. Splitting at piece boundaries is safe because merges never cross them."""
        if len(text) > _LEAF_CHARS and (
            boundary := self._next_cut(text, len(text) // 2)
        ):
            return self.encode(text[: boundary.start()]) + self.encode(
                text[boundary.start() :]
            )
        first, *rest = text.split(" ")
        encoded_rest = list(map(self._words.__getitem__, rest))
        if all(encoded_rest) and not first[-1:].isspace():
            return self._encode_pieces(first) + "".join(encoded_rest)
        return self._encode_pieces(text)

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes within a single piece by tree reduction."""
        if mid := len(data) // 2:
            return self.join(self._subtrees[data[:mid]], self._subtrees[data[mid:]])
        return chr(self._ranks[data]) if data else ""

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        tokens, window_cache = left + right, self._windows
        if not left or not right:
            return tokens
        start, end, step = len(left) - 1, len(left) + 1, 1
        while (window := window_cache[original := tokens[start:end]]) != original:
            left_compatible = (
                start == 0
                or window_cache[pair := tokens[start - 1] + window[0]] == pair
            )
            right_compatible = (
                end >= len(tokens)
                or window_cache[pair := window[-1] + tokens[end]] == pair
            )
            if left_compatible and right_compatible:
                return tokens[:start] + window + tokens[end:]
            start = start if left_compatible else max(start - step, 0)
            end = end if right_compatible else end + step
            step *= 2
        return tokens

    def forget(self) -> None:
        """Clear the caches so that a reused Python worker does not retain them."""
        for cache in (self._words, self._subtrees, self._windows):
            cache.clear()

    def _encode_word(self, word: str) -> Tokens | None:
        """Encode a word with its leading space; None if a piece could span the next space."""
        return (
            self._encode_pieces(" " + word) if word and not word[-1].isspace() else None
        )

    def _encode_pieces(self, text: str) -> Tokens:
        tokens = []
        for piece in self._split(text):
            rank = self._ranks.get(data := piece.encode())
            tokens.append(self.reduce(data) if rank is None else chr(rank))
        return "".join(tokens)

    def _encode_window(self, tokens: Tokens) -> Tokens:
        """Re-encode a window's bytes, merging the lowest rank first and the leftmost on ties."""
        data = b"".join(map(self._spelling, tokens))
        get_rank = self._ranks.get
        size = len(data)
        token_ends = list(range(1, size + 1))
        token_starts = list(range(-1, size))
        merge_heap = [
            (rank, pos, pos + 1, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, boundary, end = heappop(merge_heap)
            if token_ends[start] != boundary or token_ends[boundary] != end:
                continue
            token_ends[start], token_starts[end], token_ends[boundary] = end, start, 0
            if (
                start > 0
                and (rank := get_rank(data[token_starts[start] : end])) is not None
            ):
                heappush(merge_heap, (rank, token_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heappush(merge_heap, (rank, start, end, token_ends[end]))
        return "".join(
            [
                chr(get_rank(data[start:end]))
                for start, end in enumerate(token_ends)
                if end
            ]
        )


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value
