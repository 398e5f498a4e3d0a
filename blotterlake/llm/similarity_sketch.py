"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017) and LSH banding.

A sketch has ``t`` bins, each holding the minimum value assigned to it. In round ``i``, every element of a set
is hashed to a value between ``i`` and ``i + 1``. The value goes to a hashed bin in the first ``t`` rounds and to
bin ``i - t`` in the next ``t``, which guarantees that all bins are filled. Two sets match in a bin with a probability
equal to their Jaccard similarity, and the fraction of matching bins satisfies the same Chernoff bounds as ``t``
independent MinHashes. However, a set of ``n`` elements needs only about ``n + t log t`` hashes instead of ``n t``.
"""

import math

import numpy as np

from blotterlake.llm.batches import splitmix64
from blotterlake.llm.words import bounds_to_text_indices

EMPTY_BIN = np.iinfo(np.uint64).max

# Number of low bits that hold a value's random fraction. The high bits hold its round number.
_FRACTION_BITS = 48


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute a sketch of ``n_bins`` bins per set, from concatenated 64-bit element hashes delimited by ``offsets``.

    A set is skipped once all its bins are filled, since later rounds only produce larger values. For the
    same reason extra rounds do not change the result, so rounds run in batches of increasing size.
    """
    sketches = np.full((len(offsets) - 1, n_bins), EMPTY_BIN)
    set_indices = bounds_to_text_indices(offsets)
    completed_rounds = 0
    while len(elements):
        rounds = np.arange(
            completed_rounds,
            min(completed_rounds + completed_rounds // 2 + 1, 2 * n_bins),
            dtype=np.uint64,
        )
        hashes = splitmix64(elements[:, None] ^ splitmix64(rounds))
        bins = np.where(
            rounds < n_bins, (hashes & 0xFFFFFFFF) * n_bins >> 32, rounds % n_bins
        ).view(np.int64)
        values = rounds << _FRACTION_BITS | hashes >> 64 - _FRACTION_BITS
        np.minimum.at(
            sketches.ravel(),
            (set_indices[:, None] * n_bins + bins).ravel(),
            values.ravel(),
        )

        is_active = (sketches.max(axis=1) == EMPTY_BIN)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        completed_rounds = completed_rounds + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of ``band_rows`` bins to a bucket key, seeded by band index to keep different bands separate."""
    bands = sketches.reshape(len(sketches), -1, band_rows)
    keys = splitmix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(band_rows):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def bands_needed(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the number of bands needed for a false-negative rate of at most ``miss_rate`` at the given similarity."""
    band_mismatch_prob = 1 - similarity**band_rows
    return (
        math.ceil(math.log(miss_rate, band_mismatch_prob)) if band_mismatch_prob else 1
    )
