"""Suffix arrays built by two-stage sorting (Itoh and Tanaka, 1999), and longest common prefix (LCP) arrays."""

import numpy as np

from payloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    sliding_byte_windows,
)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of a text's suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. The order of the
    remaining L-type suffixes is induced from their successors in one pass over the first-byte buckets.
    """
    bounds = run_bounds(text)
    run_bytes = text[bounds[:-1]]
    run_lengths = np.diff(bounds)
    is_s_type = np.zeros(len(run_bytes), bool)
    is_s_type[:-1] = run_bytes[:-1] < run_bytes[1:]
    s_suffixes = np.flatnonzero(np.repeat(is_s_type, run_lengths))
    s_suffixes = s_suffixes[
        np.argsort(sliding_byte_windows(text, f"S{depth}")[s_suffixes], kind="stable")
    ]
    offsets_in_run = np.arange(len(text)) - np.repeat(bounds[:-1], run_lengths)
    return _induced_sort(text, s_suffixes, offsets_in_run)


def lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the common prefix length of each suffix and the previous one, capped at `depth` bytes."""
    words = sliding_byte_windows(text, "<u8", beyond=depth)
    lcp = np.zeros(len(suffixes), np.int64)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[suffixes[matching] + offset] ^ words[suffixes[matching - 1] + offset]
        )
        lcp[matching] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matching = matching[diff_bits == 0]
    min_lengths = len(text) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, np.minimum(min_lengths, depth))


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, offsets_in_run: np.ndarray
) -> np.ndarray:
    """Fill the buckets in ascending order, inducing each bucket's L-type predecessors into later buckets."""
    s_bounds = lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))
    empty = np.empty(0, np.int64)
    induced = [[empty] for _ in range(256)]
    if len(text):
        induced[text[-1]].append(np.array([len(text) - 1]))
    buckets = [empty]
    for byte in np.flatnonzero(np.bincount(text)):
        # Runs of this byte are induced back to front: the last byte of every run, then the second to last, etc.
        run_ends = np.concatenate(induced[byte])
        run_lengths = offsets_in_run[run_ends] + 1
        offsets_from_end = concat_ranges(np.zeros_like(run_ends), run_lengths)
        l_suffixes = (np.repeat(run_ends, run_lengths) - offsets_from_end)[
            np.argsort(offsets_from_end, kind="stable")
        ]
        bucket = np.concatenate(
            [l_suffixes, s_suffixes[s_bounds[byte] : s_bounds[byte + 1]]]
        )
        buckets.append(bucket)

        predecessors = bucket[bucket > 0] - 1
        predecessors = predecessors[text[predecessors] > byte]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        for group in filter(
            len, np.split(predecessors, run_bounds(text[predecessors]))
        ):
            induced[text[group[0]]].append(group)
    return np.concatenate(buckets)
