"""Compute MinHash signatures for all passages of a text at once, and verify candidate matches.

The root of a Cartesian tree is its smallest value, so every subsequence that lies within a node's
subtree and covers the node has that node as its MinHash. One compact window per node thus represents
all of them (Peng et al., 2023), and about ``2n / width`` nodes have a wide enough subtree.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from returnscope.llm.arrays import (
    SLICE_BYTES,
    run_start_mask,
    offsets_of,
    parent_indices,
    concat_ranges,
    mix64,
)

# Occurrences within one sliding window that make a shingle frequent, e.g. from a repeated word.
MIN_FREQUENT_SHINGLE_COUNT = 7


class Windows(NamedTuple):
    """Sliding windows starting from ``first`` to ``last`` share a ``signature`` and contain ``anchor``."""

    signature: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compact_windows(
    values: np.ndarray, range_starts: np.ndarray, range_ends: np.ndarray, width: int
) -> Windows:
    """Build compact windows for all sliding windows of ``width`` values within the given ranges.

    Range ``i`` is ``range_starts[i] : range_ends[i]``. A node of its Cartesian tree has a wide
    enough subtree if and only if it is the minimum of a sliding window, so narrow subtrees are
    never built. Ties go to the leftmost minimum.
    """
    is_wide = range_ends - range_starts >= width
    if not is_wide.any():
        return Windows(values[:0], *np.zeros((3, 0), np.int64))
    starts = np.sort(range_starts[is_wide])
    ends = np.sort(range_ends[is_wide]) - width + 1
    minima, span = values, 1
    while step := min(span, width - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    # A compact window ends when a smaller value enters the sliding window or its minimum leaves.
    is_boundary = np.append(run_start_mask(minima), True)
    is_boundary[1:] |= values[: len(minima)] == minima
    is_boundary[starts] = is_boundary[ends] = True
    bounds = np.flatnonzero(is_boundary)
    n_started, n_ended = (
        np.searchsorted(edges, bounds[:-1], "right") for edges in (starts, ends)
    )
    first = bounds[:-1][n_started > n_ended]
    last = bounds[1:][n_started > n_ended] - 1

    anchor = last.copy()
    sliding_windows = sliding_window_view(values, width)
    unanchored = np.flatnonzero(values[last] != minima[last])
    for batch in np.array_split(unanchored, len(unanchored) * width // SLICE_BYTES + 1):
        anchor[batch] += sliding_windows[last[batch]].argmin(axis=1)
    return Windows(values[anchor], anchor, first, last)


def intersect(left: Windows, right: Windows) -> Windows:
    """Interval-join the compact windows of two hashes, grouping starts that share both MinHashes."""
    first = np.sort(np.append(left.first, right.first))
    first = first[run_start_mask(first)]
    left_idx, right_idx = (
        np.searchsorted(side.first, first, "right") - 1 for side in (left, right)
    )
    signature = mix64(left.signature[left_idx]) + right.signature[right_idx]
    last = np.minimum(left.last[left_idx], right.last[right_idx])

    # Merge adjacent windows with the same signature, which occur in repetitive text.
    is_start = run_start_mask(signature)
    is_start[1:] |= first[1:] != last[:-1] + 1
    is_end = np.roll(is_start, -1)
    return Windows(
        signature[is_start],
        left.anchor[left_idx][is_start],
        first[is_start],
        last[is_end],
    )


def max_missing_shingles(width: int, threshold: float) -> int:
    """Return how many of a window's shingles a match can lack and still meet ``threshold``."""
    n_shared = np.arange(width + 1)
    return int((n_shared / (2 * width - n_shared) >= threshold).sum()) - 1


def find_frequent_shingle_runs(
    values: np.ndarray, width: int, min_count: int, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the sliding windows in which a value occurs at least ``min_count`` times.

    Returns the first ``prefix_length`` positions of those windows. Each position appears once per
    frequent value, paired with a position where that value occurs.
    """
    order = np.argsort(values, kind="stable")
    high = order[min_count - 1 :]
    low = order[: len(high)]
    is_dense = (values[low] == values[high]) & (high - low < width)
    low, high = low[is_dense], high[is_dense]
    first = np.maximum(high - width + 1, 0)
    end = np.minimum(low + prefix_length, len(values))
    is_start = run_start_mask(values[low])
    is_start[1:] |= first[1:] > end[:-1]
    sizes = end[np.roll(is_start, -1)] - first[is_start]
    return concat_ranges(first[is_start], sizes), np.repeat(low[is_start], sizes)


def select_probe_positions(
    hashes: np.ndarray,
    frequencies: np.ndarray,
    is_pending: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select probe positions so that any match adding a pending shingle to a passage hits one.

    ``frequencies`` gives how common each shingle is, and is 0 if it has no earlier occurrence. A
    similar window lacks at most ``max_missing`` shingles, so it contains one of any
    ``max_missing + 1``; the rarest are chosen. Each probe is paired with the position of a frequent
    shingle that the similar window must also contain, or -1 if there is none.
    """
    max_missing = max_missing_shingles(width, threshold)

    # A passage's shared shingles span a full window, with gaps of at most 2 * max_missing.
    candidates = np.flatnonzero(frequencies)
    bounds = np.flatnonzero(
        np.diff(candidates, prepend=-np.inf, append=np.inf) > 2 * max_missing + 1
    )
    candidates = candidates[
        np.repeat(
            candidates[bounds[1:] - 1] - candidates[bounds[:-1]] + 1 >= width,
            np.diff(bounds),
        )
    ]
    is_candidate = np.zeros(len(frequencies), bool)
    is_candidate[candidates] = True

    n_candidates, n_pending = (
        sums[width:] - sums[:-width]
        for sums in map(offsets_of, (is_candidate, is_pending))
    )
    starts = np.flatnonzero((n_candidates >= width - max_missing) & (n_pending > 0))
    if not len(starts):
        return starts, starts
    frequent_by_start = np.full(len(hashes), -1)
    probe_batches = []
    repetitive_starts, repeated_positions = find_frequent_shingle_runs(
        hashes, width, MIN_FREQUENT_SHINGLE_COUNT + max_missing, 1
    )
    frequent_by_start[repetitive_starts] = repeated_positions
    for batch in np.array_split(starts, len(starts) * width // SLICE_BYTES + 1):
        windows = batch[:, None] + np.arange(width)
        eligible = is_pending[windows]
        # A few pending shingles between resolved ones can join a passage without being shared.
        before, after = (
            np.logical_or.accumulate(~eligible[:, ::direction], 1)
            for direction in (1, -1)
        )
        eligible[
            (eligible & before & after[:, ::-1]).any(1)
            & (n_pending[batch] <= max_missing)
        ] = True
        # A frequent shingle is the least selective probe for its window, so rank it last.
        has_frequent = frequent_by_start[batch] >= 0
        is_frequent = has_frequent[:, None] & (
            hashes[windows] == hashes[frequent_by_start[batch], None]
        )
        eligible[(eligible & is_frequent).any(1)] = True
        cost = np.where(
            is_frequent, np.inf, frequencies[windows] * is_candidate[windows]
        )
        # Resolved shingles also detect a match, so use them if the pending ones are far more common.
        all_costs, eligible_costs = np.sort([cost, np.where(eligible, cost, np.nan)])[
            ..., : max_missing + 1
        ]
        eligible[
            (max_missing + 1) * all_costs.sum(1) < np.nansum(eligible_costs, 1)
        ] = True
        rarest = np.argsort(np.where(eligible, cost, np.inf), 1, kind="stable")[
            :, : max_missing + 1
        ]
        positions = batch[:, None] + rarest
        encoded_pairs = (frequent_by_start[batch, None] + 1) * len(hashes) + positions
        probe_batches.append(
            np.unique(
                encoded_pairs[
                    np.take_along_axis(eligible, rarest, 1) & is_candidate[positions]
                ]
            )
        )
    frequent_positions, positions = np.divmod(
        np.unique(np.concatenate(probe_batches)), len(hashes)
    )
    positions, frequent_positions = _probe_around_short_repeats(
        hashes, positions, frequent_positions - 1, width, 2 * max_missing + 1
    )
    return (
        positions[is_candidate[positions]],
        frequent_positions[is_candidate[positions]],
    )


def _probe_around_short_repeats(
    hashes: np.ndarray,
    positions: np.ndarray,
    frequent_positions: np.ndarray,
    width: int,
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace probes on a frequent shingle with probes around it if it spans less than a window.

    Such a span is too short to be a passage, so a match must also share a shingle at most
    ``max_gap`` positions beyond its ends.
    """
    is_frequent = (frequent_positions >= 0) & (
        hashes[positions] == hashes[frequent_positions]
    )
    if not is_frequent.any():
        return positions, frequent_positions
    occurrences = np.flatnonzero(np.isin(hashes, hashes[positions[is_frequent]]))
    occurrences = occurrences[np.argsort(hashes[occurrences], kind="stable")]
    is_start = run_start_mask(hashes[occurrences]) | (
        np.diff(occurrences, prepend=0) > max_gap
    )
    first = occurrences[is_start]
    last = occurrences[np.roll(is_start, -1)]
    span_ids = np.zeros(len(hashes), np.int64)
    span_ids[occurrences] = np.cumsum(is_start) - 1
    is_replaced = is_frequent & (last - first + 1 < width)[span_ids[positions]]

    short_spans = np.unique(span_ids[positions[is_replaced]])
    steps = np.arange(1, max_gap + 1)
    neighbours = np.hstack(
        [first[short_spans, None] - steps, last[short_spans, None] + steps]
    ).ravel()
    in_bounds = (neighbours >= 0) & (neighbours < len(hashes))
    span_starts = np.repeat(first[short_spans], 2 * max_gap)
    return np.append(positions[~is_replaced], neighbours[in_bounds]), np.append(
        frequent_positions[~is_replaced], span_starts[in_bounds]
    )


def find_similar_spans(
    query: np.ndarray, candidate: np.ndarray, width: int, threshold: float
) -> list[tuple[int, int, float]]:
    """Find spans where aligned ``width``-shingle windows of ``query`` and ``candidate`` are similar.

    Returns each span's start and end, with unshared shingles trimmed from its edges, and the
    minimum Jaccard similarity of its windows. Each shingle is matched at most once, so repeated
    shingles can cause the similarity to be underestimated, but never overestimated.
    """
    size = min(len(query), len(candidate))
    _, *span_columns = find_similar_spans_batch(
        query[:size], candidate[:size], np.array([size]), width, threshold
    )
    return list(zip(*(column.tolist() for column in span_columns)))


def find_similar_spans_batch(
    queries: np.ndarray,
    candidates: np.ndarray,
    sizes: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``find_similar_spans`` for concatenated sequence pairs of the given ``sizes``.

    Returns each span's pair index, its start and end within that pair, and its minimum similarity.
    """
    pair_ids = parent_indices(sizes)
    offsets = offsets_of(sizes)
    size = len(queries)
    is_equal = queries == candidates
    matched = np.flatnonzero(is_equal)
    unmatched = np.flatnonzero(~is_equal)
    # Salt by pair so that a displaced shingle cannot match one from another pair.
    salt = mix64(np.arange(len(sizes), dtype=np.uint64))[pair_ids[unmatched]]
    salted = (
        side[unmatched].astype(np.uint64) + salt for side in (queries, candidates)
    )
    query_idx, candidate_idx = (
        np.append(matched, unmatched[positions])
        for positions in _first_common_indices(*salted)
    )

    # Two matching shingles count towards every window that contains both of their positions.
    range_starts = np.maximum(np.maximum(query_idx, candidate_idx) - width + 1, 0)
    range_ends = np.maximum(np.minimum(query_idx, candidate_idx) + 1, range_starts)
    deltas = np.bincount(range_starts, minlength=size + 1) - np.bincount(
        range_ends, minlength=size + 1
    )
    n_shared = np.cumsum(deltas)[:size]
    similarity = n_shared / (2 * width - n_shared)
    is_similar = (similarity >= threshold) & (
        np.arange(size) + width <= offsets[1:][pair_ids]
    )
    starts = np.flatnonzero(is_similar)
    n_similar_before = offsets_of(is_similar)
    if not len(starts):
        return starts, starts, starts, similarity[:0]

    shared = np.sort(
        query_idx[n_similar_before[range_starts] < n_similar_before[range_ends]],
        kind="stable",
    )
    is_span_start = run_start_mask(pair_ids[starts]) | (
        np.diff(starts, prepend=0) > width
    )
    span_offsets = np.flatnonzero(is_span_start)
    span_ids = np.cumsum(is_span_start) - 1
    span_starts = shared[np.searchsorted(shared, starts[is_span_start])]
    span_ends = (
        shared[np.searchsorted(shared, starts[np.roll(is_span_start, -1)] + width) - 1]
        + 1
    )
    is_contained = (span_starts[span_ids] <= starts) & (
        starts + width <= span_ends[span_ids]
    )
    max_similarity = np.maximum.reduceat(similarity[starts], span_offsets)
    min_similarity = np.minimum.reduceat(
        np.where(is_contained, similarity[starts], max_similarity[span_ids]),
        span_offsets,
    )
    span_pair_ids = pair_ids[span_starts]
    return (
        span_pair_ids,
        span_starts - offsets[span_pair_ids],
        span_ends - offsets[span_pair_ids],
        min_similarity,
    )


def _first_common_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index in each array of every value common to both."""
    right_idx = pc.index_in(left, pa.array(right)).fill_null(-1).to_numpy()
    left_idx = np.flatnonzero(right_idx >= 0)
    right_idx, first_idx = np.unique(right_idx[left_idx], return_index=True)
    return left_idx[first_idx], right_idx
