"""Word shingling, MinHash signatures, and approximate and exact Jaccard comparison."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aftermath.llm.batches import lengths_to_offsets, concat_ranges

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURE_CHUNK_SIZE = 32
_COMPARISON_BATCH_WORDS = 1 << 20


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all `width`-word shingles, and each text's offset into them.

    Texts are lowercased and split on whitespace. A text with fewer than `width` words produces one
    shingle, and a text with no words produces none.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = tokens.values.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

    # Zero-pad each text so that shingles never cross into the next one.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 32
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return hashes[concat_ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


def minhash(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Return one signature per text: 16 bits of the minimum hash for each of `size` permutations."""
    signatures = np.zeros((len(offsets) - 1, size), np.uint16)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    values = hashes.astype(np.uint32)
    starts = offsets[nonempty_rows]
    permuted = np.empty_like(values)
    for i in range(size):
        np.multiply(values, np.uint32(xxhash.xxh32_intdigest(b"", i) | 1), out=permuted)
        signatures[nonempty_rows, i] = np.minimum.reduceat(permuted, starts)
    return signatures


def probability_of_reaching_threshold(
    threshold: float, matches: int, compared: int
) -> float:
    """Return the posterior probability that similarity >= `threshold`, given a uniform prior.

    The posterior is Beta(matches + 1, compared - matches + 1), whose tail is a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def compute_min_matches(
    threshold: float, tolerance: float, size: int
) -> dict[int, int]:
    """Map each number of compared values to the minimum matches a pair needs to avoid pruning."""
    return {
        compared: sum(
            probability_of_reaching_threshold(threshold, k, compared) < tolerance
            for k in range(compared)
        )
        for compared in [
            *range(_SIGNATURE_CHUNK_SIZE, size, _SIGNATURE_CHUNK_SIZE),
            size,
        ]
    }


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: dict[int, int]
) -> np.ndarray:
    """Compare each pair's signatures chunk by chunk, pruning pairs with too few matches early."""
    matches = np.zeros(len(pairs), np.int64)
    for start, end in pairwise([0, *min_matches]):
        chunk = signatures[:, start:end]
        matches += (chunk[pairs[:, 0]] == chunk[pairs[:, 1]]).sum(axis=1)
        is_candidate = matches >= min_matches[end]
        pairs = pairs[is_candidate]
        matches = matches[is_candidate]
    return pairs


def exact_similarity(texts: pa.Array, pairs: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity of the shingle sets of each pair of texts."""
    if not len(pairs):
        return np.zeros(0)
    text_indices, pairs = np.unique(pairs, return_inverse=True)
    hashes, offsets = shingle_hashes(texts.take(text_indices), width)
    rows = np.repeat(np.arange(len(text_indices)), np.diff(offsets))
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    bitsets = np.zeros((len(text_indices), shingle_ids.max() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, shingle_ids // 64), 1 << (shingle_ids % 64).astype(np.uint64)
    )

    n_batches = len(pairs) * bitsets.shape[1] // _COMPARISON_BATCH_WORDS + 1
    intersection = np.concatenate(
        [
            np.bitwise_count(bitsets[batch[:, 0]] & bitsets[batch[:, 1]]).sum(axis=1)
            for batch in np.array_split(pairs, n_batches)
        ]
    )
    return intersection / (
        np.bitwise_count(bitsets).sum(axis=1)[pairs].sum(axis=1) - intersection
    )
