"""Suffix arrays, longest common prefix (LCP) arrays and longest previous factors for anchor-aligned text windows."""

from collections.abc import Iterator

import numpy as np

NO_MATCH = -1


def build_suffix_arrays(
    rows: np.ndarray, groups: np.ndarray, anchor: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the suffixes starting at each column of the byte matrix `rows`, from `anchor` down to 0.

    Yields the row indices in suffix order within their ascending `groups`, and each suffix's LCP length with the next.
    Only the first order is computed by comparing suffixes. Each later one is induced from the previous order by a
    stable sort on the prepended byte.
    """
    suffixes = np.ascontiguousarray(rows[:, anchor:])
    order = np.lexsort([suffixes.view(f"S{suffixes.shape[1]}").ravel(), groups])
    mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
    lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
    ) * (np.diff(groups) == 0)
    lcp = np.append(lcp, 0).astype(np.int32)
    yield order, lcp
    for column in np.ascontiguousarray(rows[:, :anchor].T)[::-1]:
        sort_keys = groups << 8 | column[order]
        permutation = np.argsort(sort_keys, kind="stable")
        order = order[permutation]
        sort_keys = sort_keys[permutation]
        lcp = (np.minimum.reduceat(lcp, permutation) + 1) * np.append(
            sort_keys[1:] == sort_keys[:-1], False
        )
        yield order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in sorted order, return the length of its longest earlier match and the matching suffix's index.

    `positions` holds the suffixes' text offsets, and `lcp` each one's common prefix length with the next. The longest
    earlier match is the nearest preceding or following suffix in sorted order with a smaller position (Crochemore and
    Ilie, 2008). Matches shorter than `min_length` are pruned and reported as length 0 and `NO_MATCH`.
    """
    next_lengths, next_indices = _next_smaller(positions, lcp, min_length)
    reversed_matches = _next_smaller(positions[::-1], np.roll(lcp, 1)[::-1], min_length)
    prev_lengths, prev_indices_from_end = (values[::-1] for values in reversed_matches)
    lengths = np.maximum(next_lengths, prev_lengths)
    match_indices = np.where(
        next_lengths > prev_lengths,
        next_indices,
        len(positions) - 1 - prev_indices_from_end,
    )
    return np.where(lengths >= min_length, lengths, 0), np.where(
        lengths >= min_length, match_indices, NO_MATCH
    )


def _next_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the next suffix with a smaller position by pointer jumping, and return the LCP lengths and indices."""
    lengths = lcp.copy()
    next_indices = np.arange(1, len(positions) + 1)
    active = np.arange(len(positions))
    while len(active := active[lengths[active] >= min_length]):
        active = active[positions[next_indices[active]] > positions[active]]
        skipped = next_indices[active]
        lengths[active], next_indices[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            next_indices[skipped],
        )
    return lengths, next_indices
