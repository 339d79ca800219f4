"""Vectorised numpy operations on batches of texts, so tasks never loop over bytes or words in Python."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Word character classes. Both match everything outside ASCII, so they behave the same on bytes and characters.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Processing a chunk uses up to 70 times its size in memory.
CHUNK_BYTES = 512 << 10

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text `i` are `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def limit_arrow_batch_size(
    spark: SparkSession, max_bytes: int = 2 * CHUNK_BYTES
) -> None:
    """Limit Arrow batches sent to Python to `max_bytes` (default 1 MiB), unless the session already sets a limit.

    Both the JVM and the worker retain buffers several times the size of their largest batch. Does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(max_bytes))


def split_words(texts: pa.Array, char_class: str) -> TokenizedTexts:
    """Lowercase A-Z and tokenize the texts into maximal runs of `char_class`. Null texts yield no tokens."""
    data, text_offsets = utf8_bytes(texts)
    lookup_table = bytes(bool(re.match(char_class, chr(byte))) for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    follows_word = np.concatenate([[False], is_word_byte])
    follows_word[text_offsets] = False
    is_word_start = is_word_byte & ~follows_word[:-1]

    word_bytes = data[is_word_byte].tobytes().lower()
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def portions(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split the array into one or more slices of about `chunk_bytes` bytes. A single text is never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    boundaries = (
        np.flatnonzero(np.diff(to_offsets(lengths)[:-1] // chunk_bytes)) + 1
    ).tolist()
    return [
        slice(start, end)
        for start, end in zip([0, *boundaries], [*boundaries, len(texts)])
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks with about `chunk_bytes` bytes of `text`, to limit memory use per chunk."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        *full_chunks, last_chunk = portions(combined["text"], chunk_bytes)
        yield from (combined[chunk] for chunk in full_chunks)
        remainder = [combined[last_chunk]]
    yield from filter(len, remainder)
    release_buffers()


def release_buffers() -> None:
    """Release unused memory from Arrow's pool, since numpy can't reuse it and an idle worker doesn't need it."""
    pa.default_memory_pool().release_unused()


def to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each pair of start and count."""
    offsets = to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than `numpy.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    ]


def to_single_row_list(values: pa.Array) -> pa.ListArray:
    """Wrap all values in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)
