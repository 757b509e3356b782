"""Word shingle sets, stored as 64-bit fingerprints, and their MinHash signatures."""

import numpy as np
import xxhash

from payloom.llm.arrays import (
    GOLDEN_GAMMA,
    ArrowColumn,
    RaggedArray,
    concat_ranges,
    run_bounds,
    splitmix64,
    sliding_byte_windows,
)

# Hashing is vectorized for words up to this many bytes. The few longer words are hashed individually.
_SHORT_WORD_BYTES = 16

# Number of shingles permuted at a time, chosen so the products fit in the CPU cache.
_SHINGLES_PER_CHUNK = 1024


def shingle_sets(texts: ArrowColumn, width: int) -> list[np.ndarray]:
    """Return the sorted fingerprints of each text's distinct `width`-word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width` words
    produces one shingle containing all of them. A text that is null or has no words produces none.
    """
    words = _word_hashes(RaggedArray.of_bytes(texts))
    shingle_counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    word_counts = np.repeat(words.lengths, shingle_counts)
    hashes = words.values[starts]
    for offset in range(1, width):
        extended_hashes = splitmix64(
            hashes * GOLDEN_GAMMA + words.values.take(starts + offset, mode="clip")
        )
        hashes = np.where(offset < word_counts, extended_hashes, hashes)
    sorted_shingles = map(np.sort, RaggedArray.of_lengths(hashes, shingle_counts))
    return [shingles[run_bounds(shingles)[:-1]] for shingles in sorted_shingles]


def minhash_signatures(sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Return each set's minimum shingle under `num_perm` fixed random permutations, or zeros if it is empty."""
    multipliers = (
        splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )[:, None]
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        if len(shingles) > max(_SHINGLES_PER_CHUNK, 2 * num_perm):
            shingles = np.concatenate(
                [compute_signature(half) for half in np.array_split(shingles, 2)]
            )
        return shingles[(multipliers * (shingles.astype(np.uint32) | 1)).argmin(axis=1)]

    return np.array(
        [
            (
                compute_signature(shingles)
                if len(shingles)
                else np.zeros(num_perm, np.uint64)
            )
            for shingles in sets
        ]
    )


def _word_hashes(texts: RaggedArray) -> RaggedArray:
    is_upper = texts.values - np.uint8(ord("A")) < 26
    lowercased = texts.values | (is_upper.view(np.uint8) << 5)
    in_word = (lowercased != ord(" ")) & (lowercased - np.uint8(ord("\t")) > 4)
    bounds = np.zeros(len(lowercased) + 1, bool)
    bounds[texts.bounds] = True
    bounds[1:-1] |= in_word[1:] != in_word[:-1]
    bounds = np.flatnonzero(bounds)
    is_word = in_word[bounds[:-1]]
    starts = bounds[:-1][is_word]
    lengths = np.diff(bounds)[is_word]

    chunks = sliding_byte_windows(lowercased, "<u8", beyond=_SHORT_WORD_BYTES)
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        hashes = splitmix64(
            hashes + (chunks[starts + offset] & masks[np.clip(lengths - offset, 0, 8)])
        )
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(
            lowercased[starts[i] : starts[i] + lengths[i]]
        )
    return RaggedArray(hashes, np.searchsorted(starts, texts.bounds))
