"""The two task-local steps of the depth-limited suffix sort."""

import numpy as np
import xxhash

from aftermath.llm.batches import run_start_mask

_DIGIT_BYTES = 8


def leading_digits(
    data: np.ndarray, depth: int, gram: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partitioning digit and its position for each suffix of at least `depth` bytes.

    The digit is a minimiser: the minimum hash of any `gram`-byte window in the suffix's first
    `depth` bytes. Suffixes that are equal to that depth share a digit, as do most adjacent ones.
    """
    hashes = data.astype(np.uint64) + 1
    window_size = 1
    while window_size < gram:
        step = min(window_size, gram - window_size)
        hashes = hashes[:-step] * _odd_multiplier(seed, window_size) + hashes[step:]
        window_size += step
    hashes *= _odd_multiplier(seed, 0)

    position_bits = len(data).bit_length()
    minimisers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    while window_size < depth:
        step = min(window_size - gram + 1, depth - window_size)
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        window_size += step
    positions = (minimisers & (1 << position_bits) - 1).view(np.int64)
    return hashes.view(np.int64)[positions], positions


def find_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort groups of suffixes by their first `depth` bytes, most significant digit first.

    `suffixes` are offsets into `data`, and `is_group_start` marks the first of each group. Each
    pass splits the groups by their next eight bytes and drops singletons. Returns the remaining
    groups in the same format; these are exactly the repeated substrings of `depth` bytes.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digits_by_position = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digits_by_position[offset:].take(suffixes)
        if (excess_bytes := offset + _DIGIT_BYTES - depth) > 0:
            digits >>= 8 * excess_bytes
        splits = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if len(splits):
            group_ids = np.cumsum(is_group_start)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[splits]] = True
            members = np.flatnonzero(is_split[group_ids])
            sorted_members = members[np.lexsort((digits[members], group_ids[members]))]
            suffixes = suffixes.copy()
            is_group_start = is_group_start.copy()
            suffixes[members] = suffixes[sorted_members]
            is_group_start[members] |= run_start_mask(digits[sorted_members])
        has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return suffixes, is_group_start


def _odd_multiplier(seed: int, step: int) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(step.to_bytes(8), seed) | 1)
