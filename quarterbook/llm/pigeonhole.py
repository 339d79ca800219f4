"""The partition filter for exact set similarity joins (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most H tokens, where H depends on their sizes. The token universe is hash-partitioned into
segments, which splits each set into subsets. If each segment is allocated a threshold of 0, 1 or 2 and the sum
exceeds H, then by the pigeonhole principle some segment has fewer differences than its threshold. Similar sets thus
have equal subsets in a segment with threshold 1 or 2, or subsets one deletion apart in a segment with threshold 2.
Any such allocation gives exact results, so the cheapest one is used.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from quarterbook.llm.shingles import ShingleSets, mix64
from quarterbook.llm.texts import segment_ids, concat_ranges, to_offsets

# With more segments than differences, an allocation can skip segments whose subset is empty or boilerplate.
_SEGMENTS_PER_DIFFERENCE = 1.15


class SizeBands:
    """Size bands for a Jaccard threshold of `percent` / 100. All sets in a band use the same segments.

    Two sets are compared in the band of the smaller one. Each set therefore has an *entry* in its own band, and
    another in the band below if it could match a set that small.
    """

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")
        self.percent = percent
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(upper_bounds[-1] * 100**2 // min(percent, 90) ** 2 + 1)
        self._largest = np.array(upper_bounds)
        max_differences = self.most_differences(
            self._largest, np.arange(len(upper_bounds))
        )
        self.segments = ((max_differences + 1) * _SEGMENTS_PER_DIFFERENCE).astype(
            np.int64
        ) + 2

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band and lower-band flag of every entry. Empty sets have no entries."""
        own_bands, min_bands = self._largest.searchsorted(
            [sizes, -(-sizes * self.percent // 100)]
        )
        is_lower, set_indices = np.nonzero([sizes > 0, min_bands < own_bands])
        return set_indices, own_bands[set_indices] - is_lower, is_lower

    def is_own(self, sizes: np.ndarray, band: int) -> np.ndarray:
        """For sets with an entry in `band`, return whether it is their own band rather than the one below."""
        return sizes <= self._largest[band]

    def allowed_differences(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which two sets with the given combined size are similar."""
        return size_sums * (100 - self.percent) // (100 + self.percent)

    def most_differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference between each entry and any match it must find in its band."""
        max_match_sizes = np.where(
            sizes > self._largest[bands],
            self._largest[bands],
            sizes * 100 // self.percent,
        )
        return self.allowed_differences(sizes + max_match_sizes)

    def spare_segments(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return how many subset lookups each entry can skip. Any match shares more subsets than this."""
        return self.segments[bands] - self.most_differences(sizes, bands) - 1

    def subsets(
        self, sets: ShingleSets, set_indices: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all subset signatures in entry order, and the subset index of each token in those entries.

        A signature is the sum of the token hashes and a salt, so deleting a token takes a single subtraction.
        """
        sizes = sets.sizes[set_indices]
        segment_counts = self.segments[bands]
        hashes = sets.hashes[concat_ranges(sets.offsets[set_indices], sizes)]
        token_segments = (hashes >> 34).view(np.int64) * segment_counts.repeat(
            sizes
        ) >> 30
        token_subsets = to_offsets(segment_counts)[:-1].repeat(sizes) + token_segments
        signatures = mix64(
            concat_ranges((bands + 1) << 40, segment_counts).view(np.uint64)
        )
        np.add.at(signatures, token_subsets, hashes)
        return signatures, token_subsets


def find_spanning_links(
    sets: ShingleSets,
    groups: list[int],
    bands: SizeBands,
    band: int,
    num_indexed: int,
    probe_start: int,
) -> Iterator[tuple[int, int]]:
    """Join the sets from `probe_start` onwards to the first `num_indexed` sets. All must have an entry in `band`.

    Yields only the pairs of `groups` needed to connect all similar sets (a spanning forest). Candidates that are
    already connected are not verified, so a thousand near-duplicates take a thousand verifications.
    """
    filter_candidates = _build_candidate_filter(sets, bands, band)
    labels = np.array(groups)
    for probe_id, candidate_ids in candidates(
        sets, bands, band, num_indexed, probe_start
    ):
        candidate_ids, min_overlaps = filter_candidates(
            probe_id, candidate_ids[labels[candidate_ids] != labels[probe_id]]
        )
        for candidate_id, min_overlap in zip(
            candidate_ids.tolist(), min_overlaps.tolist()
        ):
            if (
                labels[candidate_id] != labels[probe_id]
                and sets.overlap(probe_id, candidate_id) >= min_overlap
            ):
                labels[labels == labels[candidate_id]] = labels[probe_id]
                yield groups[probe_id], groups[candidate_id]


def sum_match_weights(
    sets: ShingleSets,
    weights: np.ndarray,
    bands: SizeBands,
    band: int,
    num_indexed: int,
    probe_start: int,
) -> np.ndarray:
    """Sum the `weights` of each set's matches, using the same join as `find_spanning_links`.

    Every pair is verified but not stored. A pair with entries in two bands is counted in the smaller set's band.
    """
    filter_candidates = _build_candidate_filter(sets, bands, band)
    is_own_band = bands.is_own(sets.sizes, band)
    sums = np.zeros_like(weights)
    for probe_id, candidate_ids in candidates(
        sets, bands, band, num_indexed, probe_start
    ):
        candidate_ids, min_overlaps = filter_candidates(
            probe_id,
            candidate_ids[
                (candidate_ids < probe_id)
                & (is_own_band[candidate_ids] | is_own_band[probe_id])
            ],
        )
        match_ids = candidate_ids[
            sets.overlaps(probe_id, candidate_ids) >= min_overlaps
        ]
        sums[probe_id] += weights[match_ids].sum()
        sums[match_ids] += weights[probe_id]
    return sums


def candidates(
    sets: ShingleSets, bands: SizeBands, band: int, num_indexed: int, probe_start: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set that has candidates, with the indexed sets found by its cheapest threshold allocation.

    Each signature has two posting lists: an even-numbered one for the sets that have it as a subset, and the next
    one for the sets that have it in the one-deletion neighbourhood of a subset.
    """
    num_sets = len(sets.sizes)
    num_segments = bands.segments[band]
    signatures, token_subsets = bands.subsets(
        sets, np.arange(num_sets), np.full(num_sets, band)
    )
    codes, unique_signatures = pd.factorize(
        np.concatenate([signatures, signatures[token_subsets] - sets.hashes])
    )
    subset_lists, deletion_lists = np.split(2 * codes, [len(signatures)])
    subset_indices = np.arange(len(signatures))

    index_keys = np.concatenate([subset_lists, deletion_lists + 1])
    indexed_ids = np.concatenate([subset_indices, token_subsets]) // num_segments
    index_keys = index_keys[indexed_ids < num_indexed]
    indexed_ids = indexed_ids[indexed_ids < num_indexed]
    list_lengths = np.bincount(index_keys, minlength=2 * len(unique_signatures))

    exact_costs = list_lengths[subset_lists] - (
        subset_indices < num_indexed * num_segments
    )
    deletion_costs = list_lengths[subset_lists + 1] + np.bincount(
        token_subsets, list_lengths[deletion_lists], len(signatures)
    )
    required_totals = bands.most_differences(sets.sizes, np.full(num_sets, band)) + 1
    required_totals[:probe_start] = 0
    thresholds = allocate_segment_thresholds(
        exact_costs.reshape(num_sets, -1),
        deletion_costs.reshape(num_sets, -1),
        required_totals,
    ).ravel()

    use_exact = (thresholds > 0) & (exact_costs > 0)
    use_deletion = thresholds == 2
    probe_keys = np.concatenate(
        [
            subset_lists[use_exact],
            subset_lists[use_deletion] + 1,
            deletion_lists[use_deletion[token_subsets]],
        ]
    )
    probe_ids = (
        np.concatenate(
            [
                subset_indices[use_exact],
                subset_indices[use_deletion],
                token_subsets[use_deletion[token_subsets]],
            ]
        )
        // num_segments
    )
    return _union_posting_lists(
        probe_keys[list_lengths[probe_keys] > 0],
        probe_ids[list_lengths[probe_keys] > 0],
        index_keys,
        indexed_ids,
        num_indexed,
    )


def allocate_segment_thresholds(
    exact_costs: np.ndarray, deletion_costs: np.ndarray, required_totals: np.ndarray
) -> np.ndarray:
    """Return a threshold per (set, segment), greedily taking the cheapest increments up to each set's required total.

    Raising a threshold from 0 to 1 adds `exact_costs` candidates. Only then can it go to 2, adding `deletion_costs`.
    """
    step_costs = np.hstack([exact_costs, np.maximum(exact_costs, deletion_costs)])
    is_selected = np.empty(step_costs.shape, bool)
    np.put_along_axis(
        is_selected,
        step_costs.argsort(axis=1, stable=True),
        np.arange(step_costs.shape[1]) < required_totals[:, None],
        axis=1,
    )
    return is_selected.reshape(len(step_costs), 2, -1).sum(axis=1)


def _union_posting_lists(
    probe_keys: np.ndarray,
    probe_ids: np.ndarray,
    index_keys: np.ndarray,
    indexed_ids: np.ndarray,
    num_indexed: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Union the posting lists of each probe set. Lists are stored as bitsets, so long ones cost no more than short ones."""
    probe_rows, unique_keys = pd.factorize(probe_keys)
    index_rows = pd.Index(unique_keys).get_indexer(index_keys)
    index_rows, indexed_ids = index_rows[index_rows >= 0], indexed_ids[index_rows >= 0]
    bitsets = np.zeros((len(unique_keys), num_indexed // 8 + 1), np.uint8)
    np.bitwise_or.at(
        bitsets,
        (index_rows, indexed_ids >> 3),
        (128 >> (indexed_ids & 7)).astype(np.uint8),
    )

    probe_order = np.argsort(probe_ids)
    unique_probe_ids, starts = np.unique(probe_ids[probe_order], return_index=True)
    for probe_id, rows in zip(
        unique_probe_ids.tolist(), np.split(probe_rows[probe_order], starts[1:])
    ):
        yield probe_id, np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(bitsets[rows]))
        )


def _build_candidate_filter(
    sets: ShingleSets, bands: SizeBands, band: int
) -> Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a cheap filter that returns the candidates that may be similar to a set, and the minimum overlap for each."""
    sizes = sets.sizes
    parities = _parity_signatures(sets, words=bands.segments[band] // 6 + 1)

    def filter_candidates(
        probe_id: int, candidate_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        size_sums = sizes[candidate_ids] + sizes[probe_id]
        max_differences = bands.allowed_differences(size_sums)
        may_match = (
            np.bitwise_count(parities[candidate_ids] ^ parities[probe_id]).sum(
                axis=1, dtype=np.int64
            )
            <= max_differences
        )
        return (
            candidate_ids[may_match],
            (size_sums - max_differences + 1)[may_match] // 2,
        )

    return filter_candidates


def _parity_signatures(sets: ShingleSets, words: int) -> np.ndarray:
    """Return a bitmap per set marking the hash buckets that hold an odd number of its tokens.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * words
    buckets = segment_ids(sets.sizes) * num_bits + (
        sets.hashes % np.uint64(num_bits)
    ).view(np.int64)
    is_odd = np.bincount(buckets, minlength=len(sets.sizes) * num_bits) % 2 == 1
    return np.packbits(is_odd).view(np.uint64).reshape(-1, words)
