"""Find repeated substrings within one shard of text using the Burrows-Wheeler transform (BWT).

The LCP array is computed as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013). LCP values are produced in increasing order, so the algorithm
stops as soon as it reaches the target length. The text is treated as cyclic.
"""

import numpy as np

from tillhouse.llm.arrays import expand_ranges, find_run_starts


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first `depth` symbols, using prefix doubling."""
    suffix_array = np.argsort(symbols, kind="stable")
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while prefix_length < depth:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        keys, ranks_per_key = ranks, 63 // bits_per_rank
        for step in range(1, ranks_per_key):
            keys = keys << bits_per_rank | np.roll(ranks, -step * prefix_length)
        suffix_array = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        sorted_keys = keys[suffix_array]
        ranks[suffix_array] = np.cumsum(
            np.diff(sorted_keys, prepend=sorted_keys[0]) != 0
        )
    return suffix_array


class RunLengthBWT:
    """Run-length encoded BWT, representing the symbol that precedes each sorted suffix."""

    def __init__(self, symbols: np.ndarray, suffix_array: np.ndarray) -> None:
        bwt = symbols[suffix_array - 1]
        self._starts = find_run_starts(bwt)
        self._lengths = np.diff(self._starts, append=len(bwt))
        self._run_of_row = np.repeat(np.arange(len(self._starts)), self._lengths)

        run_heads = bwt[self._starts]
        sorted_runs = np.argsort(run_heads, kind="stable")
        self._targets = np.empty_like(sorted_runs)
        self._targets[sorted_runs] = (
            np.cumsum(self._lengths[sorted_runs]) - self._lengths[sorted_runs]
        )

        is_same_symbol = run_heads[sorted_runs[1:]] == run_heads[sorted_runs[:-1]]
        prev_runs = sorted_runs[:-1][is_same_symbol]
        next_runs = sorted_runs[1:][is_same_symbol]
        self._previous_alike = np.full(len(run_heads), -1)
        self._next_alike = np.full(len(run_heads), len(run_heads))
        self._previous_alike[next_runs], self._next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend_backward(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given disjoint suffix array intervals, return the intervals of all their one-symbol left extensions.

        The first run of each symbol within an interval gives a new lower bound, and the last run gives its upper bound.
        """
        first_runs = self._run_of_row[lower_bounds]
        last_runs = self._run_of_row[upper_bounds - 1]
        run_counts = last_runs - first_runs + 1
        runs = expand_ranges(first_runs, run_counts)
        interval_ids = np.repeat(np.arange(len(lower_bounds)), run_counts)

        def apply_lf_mapping(indices: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            selected_runs = runs[indices]
            run_offsets = np.clip(
                bounds[interval_ids[indices]] - self._starts[selected_runs],
                0,
                self._lengths[selected_runs],
            )
            return np.sort(self._targets[selected_runs] + run_offsets)

        first_occurrences = np.flatnonzero(
            self._previous_alike[runs] < first_runs[interval_ids]
        )
        last_occurrences = np.flatnonzero(
            self._next_alike[runs] > last_runs[interval_ids]
        )
        return apply_lf_mapping(first_occurrences, lower_bounds), apply_lf_mapping(
            last_occurrences, upper_bounds
        )


def compute_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Intervals are extended breadth-first. The first interval to end at a row determines that row's LCP value.
    Intervals ending at a row whose value is already known add no information and are pruned.
    """
    bwt = RunLengthBWT(symbols, suffix_array)
    lcp = np.full(len(symbols) + 1, max_lcp, np.int32)
    lcp[0] = lcp[-1] = 0
    lower_bounds = np.array([0])
    upper_bounds = np.array([len(symbols)])
    for length in range(max_lcp):
        lower_bounds, upper_bounds = bwt.extend_backward(lower_bounds, upper_bounds)
        is_unset = lcp[upper_bounds] == max_lcp
        lower_bounds = lower_bounds[is_unset]
        upper_bounds = upper_bounds[is_unset]
        lcp[upper_bounds] = length
    return lcp[:-1]


def has_earlier_occurrence(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions whose substring of `length` symbols also occurs at an earlier position."""
    suffix_array = build_suffix_array(symbols, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(symbols, suffix_array, length) < length
    )
    is_duplicate = np.ones(len(symbols), bool)
    is_duplicate[np.minimum.reduceat(suffix_array, group_starts)] = False
    return is_duplicate
