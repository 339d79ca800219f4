"""Build shingle (word n-gram) sets for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from quarterbook.llm.texts import (
    NON_SPACE,
    distinct,
    segment_ids,
    concat_ranges,
    split_words,
    to_offsets,
)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored in two parallel arrays, where set `i` is the slice `offsets[i]:offsets[i + 1]`.

    `ids` uniquely identify shingles within the batch and are sorted within each set. `hashes` are stable across
    batches. Hashes are only used to generate candidates, so collisions affect performance but not correctness.
    """

    ids: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def overlap(self, left: int, right: int) -> int:
        """Return the exact intersection size of two non-empty sets."""
        left_ids, right_ids = (
            self.ids[self.offsets[i] : self.offsets[i + 1]] for i in (left, right)
        )
        return np.count_nonzero(
            right_ids.take(right_ids.searchsorted(left_ids), mode="clip") == left_ids
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of set `probe` with each set in `candidates`."""
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        probe_shingles = self.ids[self.offsets[probe] : self.offsets[probe + 1]]
        candidate_shingles = self.ids[concat_ranges(self.offsets[candidates], sizes)]
        return np.bincount(
            segment_ids(sizes)[np.isin(candidate_shingles, probe_shingles)],
            minlength=len(candidates),
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct n-grams of `shingle_size` whitespace-separated words, with A-Z lowercased.

    A shorter text produces a single shingle of all its words, and a text without words produces none.
    """
    words = split_words(texts, NON_SPACE)
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = words.offsets[1:].repeat(shingle_counts)
    pad_id = len(words.vocabulary)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.append(
        pd.util.hash_array(vocabulary, categorize=False), np.uint64(0)
    )

    ids = np.zeros(len(starts), np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    id_bound = 1
    for offset in range(shingle_size):
        word_ids = np.where(
            starts + offset < ends, words.ids.take(starts + offset, mode="clip"), pad_id
        )
        if id_bound * (pad_id + 1) >= 1 << 63:
            ids, id_bound = _to_dense_ids(ids)
        ids = ids * (pad_id + 1) + word_ids
        id_bound = id_bound * (pad_id + 1)
        hashes = mix64(hashes + word_hashes[word_ids])
    ids, id_bound = _to_dense_ids(ids)

    hash_by_id = np.zeros(id_bound, np.uint64)
    hash_by_id[ids] = hashes
    text_indices, ids = np.divmod(
        distinct(segment_ids(shingle_counts) * id_bound + ids), id_bound
    )
    return ShingleSets(
        ids,
        hash_by_id[ids],
        to_offsets(np.bincount(text_indices, minlength=len(texts))),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _to_dense_ids(ids: np.ndarray) -> tuple[np.ndarray, int]:
    dense_ids, unique_ids = pd.factorize(ids)
    return dense_ids, len(unique_ids) + 1
