"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup 2017) and LSH banding.

The probability that two sketches match in a coordinate equals the Jaccard similarity of their sets. The number
of matches satisfies Chernoff bounds for sets of any size, as with one MinHash per coordinate, but a set of n
elements needs only about n + t log t hashes for t coordinates.
"""

import numpy as np

from pullcast.llm.arrays import mix64, offsets_to_segment_ids

_EMPTY_BIN = np.iinfo(np.int64).max
_VALUE_BITS = 47


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Return one row of ``sketch_size`` coordinates for each set of 64-bit ``elements``.

    Each round hashes every element to a bin, and a bin keeps the minimum value from the first round that hit it.
    After ``sketch_size`` rounds the bins are filled sequentially, so a non-empty set ends up with no empty bins.
    A set is skipped once all its bins are filled, because later rounds cannot change them.
    """
    sketches = np.full((len(offsets) - 1, sketch_size), _EMPTY_BIN)
    set_ids = offsets_to_segment_ids(offsets)
    has_empty_bins = np.diff(offsets) > 0
    for round_number, seed in enumerate(mix64(np.arange(2 * sketch_size))):
        if not len(elements):
            break
        hashes = mix64(elements ^ seed).view(np.uint64)
        bins = (
            (hashes % sketch_size).view(np.int64)
            if round_number < sketch_size
            else round_number - sketch_size
        )
        values = (hashes >> (64 - _VALUE_BITS)).view(
            np.int64
        ) | round_number << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), set_ids * sketch_size + bins, values)
        has_empty_bins[has_empty_bins] = (sketches[has_empty_bins] == _EMPTY_BIN).any(
            axis=1
        )
        is_active = has_empty_bins[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into ``num_bands`` equal-sized bands and return one hash per band."""
    keys = np.arange(num_bands)
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(mix64(keys) ^ coordinates)
    return keys
