"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

In each of the first ``num_bins`` rounds every element is hashed into a random bin, and in round
``num_bins + j`` into bin ``j``, which guarantees that all bins are filled. A bin keeps the minimum
hash from the first round that hits it, and a set stops early once all its bins are filled, so a
large set needs a single round. Two sets match in a bin with probability equal to their Jaccard
similarity, and the number of matching bins obeys the same Chernoff bounds as independent MinHashes.
"""

import math

import numpy as np

from growthledger.llm.blocks import mix, offsets_to_segment_ids, generate_hash_seeds

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = np.uint64(16)
_HALF_WORD_BITS = np.uint64(32)


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    """Return a row of ``num_bins`` bins for each set of 64-bit hashes delimited by ``offsets``."""
    if not 0 < 2 * num_bins < 2 ** int(_ROUND_BITS):
        raise ValueError(f"Cannot make sketches of {num_bins} bins")
    sketches = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN)
    set_ids = offsets_to_segment_ids(offsets)
    seeds = generate_hash_seeds(2 * num_bins)
    next_round = 0
    while len(elements) and next_round < 2 * num_bins:
        # Later rounds cannot change a filled bin, so rounds run in batches that double in size.
        rounds = np.arange(next_round, min(max(2 * next_round, 1), 2 * num_bins))[
            :, None
        ]
        hashes = mix(elements ^ seeds[rounds])
        bins = (
            ((hashes >> _HALF_WORD_BITS) * np.uint64(num_bins)) >> _HALF_WORD_BITS
        ).view(np.int64)
        bins = np.where(rounds < num_bins, bins, rounds - num_bins)
        values = (hashes << _ROUND_BITS) >> _ROUND_BITS
        values |= rounds.view(np.uint64) << (np.uint64(64) - _ROUND_BITS)
        np.minimum.at(
            sketches.reshape(-1), (bins + set_ids * num_bins).ravel(), values.ravel()
        )
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


def required_band_count(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the bands needed to cap the false negative rate at ``miss_rate`` for a similarity."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows_per_band)))


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` bins to a signed 64-bit key, using per-band seeds."""
    salted = mix(sketches ^ generate_hash_seeds(sketches.shape[1]))
    return salted.reshape(len(sketches), -1, rows_per_band).sum(axis=2).view(np.int64)
