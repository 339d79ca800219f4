"""Finding and removing the passages of a test set in a training corpus, through one FM-index per shard.

A shard is a few megabytes of whole documents as a task reads them, so no text is shuffled. Its index is one row
of a table, which can be stored and searched again for the next test set without the texts.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from quarterbook.core.storage import materialize, materialized
from quarterbook.functions.arrays import let
from quarterbook.llm.fm_index import FmIndex, RankedBits
from quarterbook.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_single_row_list,
    chunk_batches,
    segment_ids,
    concat_ranges,
    release_buffers,
    split_words,
    to_offsets,
    limit_arrow_batch_size,
)

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_INDEX_SCHEMA = (
    "doc_ids array<bigint>, text_hashes array<bigint>, word_counts array<bigint>, vocabulary array<binary>, "
    "levels array<binary>, sampled binary, samples binary"
)
_HITS_SCHEMA = "doc_id bigint, text_hash bigint, n_words bigint, starts array<bigint>, ends array<bigint>, items array<string>"

# In a shard's text, this symbol follows each document and the words are numbered after it.
_SEPARATOR = 1

Batches = Iterator[pa.RecordBatch]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """`search_index` over a new index of the documents, which is stored only if several blocks must read it."""
    if (benchmark.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) <= block_bytes:
        return _search(
            _select_hashed_texts(docs),
            partial(_build_index_shards, shard_bytes),
            benchmark,
            window,
            block_bytes,
        )
    with materialized(build_index(docs, shard_bytes)) as stored:
        return search_index(stored, benchmark, window, block_bytes)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per shard. Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return _select_hashed_texts(docs).mapInArrow(
        partial(_build_index_shards, shard_bytes), _INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the index for every `window` consecutive words of each (`item_id`, `text`), or all of a shorter item.

    Returns per document its `n_words`, the merged `spans` (`start`, `end` exclusive, in words) that occurrences
    cover, the `n_hit` words in them, and the ids of the `items` found, sorted as strings. The items are sent to
    the shards in blocks of at most `block_bytes`, or of one item, so a test set may have any size.

    A document is a `doc_id` and a `text_hash`: repeated rows have one result, while different texts under one id,
    null included, are judged each on its own. A null text has no words, so such an item matches nothing. An item
    without an id still marks words, and repeated items count once.
    """
    return _search(index, iter, benchmark, window, block_bytes)


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """The rows of `docs` in which `find_contamination` found nothing."""
    found = materialize(contamination.where("n_hit > 0").select("doc_id", "text_hash"))
    return docs.join(found, _document_join_condition(docs, found), "left_anti")


def remove_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """All rows of `docs`, without the words of their spans and the punctuation and blanks that follow each."""
    found = materialize(
        contamination.where("n_hit > 0").select("doc_id", "text_hash", "spans")
    )
    text, spans = docs["text"], found["spans"]

    def between_spans(pieces: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.size(pieces))
        kept = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(pieces, start + 1, greatest(start, end) - start),
        )
        return array_join(flatten(kept), "")

    gap = ALPHANUMERIC.replace("^", "") + "*+"
    rest = let(
        regexp_extract_all(text, lit(f"{ALPHANUMERIC}++{gap}"), 0), between_spans
    )
    cleaned = when(spans.isNull(), text).otherwise(
        concat(regexp_extract(text, f"^{gap}", 0), rest)
    )
    joined = docs.join(found, _document_join_condition(docs, found), "left")
    return joined.withColumn("text", cleaned).drop(
        found["doc_id"], found["text_hash"], spans
    )


def _document_join_condition(docs: DataFrame, found: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (
        xxhash64(docs["text"]) == found["text_hash"]
    )


def _select_hashed_texts(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def _build_index_shards(shard_bytes: int, batches: Batches) -> Batches:
    for shard in chunk_batches(batches, shard_bytes):
        words = split_words(shard["text"], ALPHANUMERIC)
        release_buffers()
        index = FmIndex.build(
            np.insert(words.ids + _SEPARATOR + 1, words.offsets[1:], _SEPARATOR)
        )
        yield pa.record_batch(
            {
                "doc_ids": to_single_row_list(shard["doc_id"]),
                "text_hashes": to_single_row_list(shard["text_hash"]),
                "word_counts": to_single_row_list(pa.array(words.counts)),
                "vocabulary": to_single_row_list(words.vocabulary.cast(pa.binary())),
                "levels": [[level.words.tobytes() for level in index.levels]],
                "sampled": [index.sampled.words.tobytes()],
                "samples": [index.samples.tobytes()],
            }
        )


def _search(
    rows: DataFrame,
    to_shards: Callable[[Batches], Batches],
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Search the shards that each task makes of its rows, block by block, and merge what a document has of all."""
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    hits = [
        materialize(
            rows.mapInArrow(
                partial(_search_block, to_shards, items, window), _HITS_SCHEMA
            )
        )
        for items in blocks
    ]
    parts = "starts", "ends", "items"
    by_document = reduce(DataFrame.union, hits).groupBy("doc_id", "text_hash")
    gathered = by_document.agg(
        F.max("n_words").alias("n_words"), collect_set(struct(*parts)).alias("hits")
    )
    per_document = gathered.withColumns(
        {name: sort_array(flatten(f"hits.{name}")) for name in parts}
    )
    items = array_distinct(array_compact("items")).alias("items")
    merged = per_document.select(
        "doc_id", "text_hash", "n_words", _merge_spans_expr().alias("spans"), items
    )
    return merged.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """At least one block of (id, text)."""
    items = benchmark.where("text IS NOT NULL").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) + 1 > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + 1
    yield block


def _search_block(
    to_shards: Callable[[Batches], Batches],
    items: list[tuple[str | None, bytes]],
    window: int,
    batches: Batches,
) -> Batches:
    item_ids = pa.array([item_id for item_id, _ in items], pa.string())
    words = split_words(
        pa.array([text for _, text in items], pa.large_binary()), ALPHANUMERIC
    )
    for shards in to_shards(batches):
        yield from (
            _search_shard(shard, item_ids, words, window)
            for shard in shards.to_struct_array()
        )


def _search_shard(
    shard: pa.StructScalar, item_ids: pa.Array, items: TokenizedTexts, window: int
) -> pa.RecordBatch:
    word_counts = shard["word_counts"].values
    doc_offsets = to_offsets(word_counts.to_numpy() + 1)
    *levels, sampled = (
        RankedBits(np.frombuffer(bits.as_py(), "<u8"))
        for bits in (*shard["levels"], shard["sampled"])
    )
    index = FmIndex(
        doc_offsets[-1] + 1,
        levels,
        sampled,
        np.frombuffer(shard["samples"].as_py(), "<i4"),
    )

    in_shard = pc.index_in(
        items.vocabulary, shard["vocabulary"].values.cast(pa.large_binary())
    )
    symbols = pc.add(in_shard, _SEPARATOR + 1).fill_null(0).to_numpy()[items.ids]
    windows_per_item = np.maximum(items.counts - window + 1, items.counts > 0)
    item = segment_ids(windows_per_item)
    lengths = np.minimum(items.counts, window)[item]
    first_rows, counts = index.search(
        symbols, concat_ranges(items.offsets[:-1], windows_per_item), lengths
    )

    # Windows with the same words have the same rows, which are located once for all of them.
    found = pd.DataFrame(
        {"row": first_rows, "count": counts, "length": lengths, "item": item}
    )[counts > 0]
    first_rows, counts, lengths = (
        found[["row", "count", "length"]].drop_duplicates().to_numpy().T
    )
    starts = index.locate(concat_ranges(first_rows, counts))
    occurrences = pd.DataFrame(
        {"row": first_rows.repeat(counts), "length": lengths.repeat(counts)}
    )
    occurrences["doc"] = np.searchsorted(doc_offsets, starts, side="right") - 1
    pairs = occurrences.drop_duplicates().merge(found.drop_duplicates())[
        ["doc", "item"]
    ]
    pairs = pairs.drop_duplicates().sort_values("doc")

    starts, ends = _merge_spans(starts, starts + lengths.repeat(counts))
    first_spans = np.searchsorted(starts, doc_offsets)
    origins = doc_offsets[:-1].repeat(np.diff(first_spans))
    first_items = np.searchsorted(pairs["doc"], np.arange(len(doc_offsets)))
    return pa.record_batch(
        {
            "doc_id": shard["doc_ids"].values,
            "text_hash": shard["text_hashes"].values,
            "n_words": word_counts,
            "starts": pa.ListArray.from_arrays(first_spans, starts - origins),
            "ends": pa.ListArray.from_arrays(first_spans, ends - origins),
            "items": pa.ListArray.from_arrays(
                first_items, item_ids.take(pairs["item"].to_numpy())
            ),
        }
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap or touch. With both bounds sorted, a gap lies wherever a start passes the last end."""
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = starts > np.append(-1, ends[:-1])
    return starts[after_gap], ends[np.roll(after_gap, -1)]


def _merge_spans_expr() -> Column:
    """The same merge for the sorted `starts` and `ends` that several blocks found in one document."""
    return expr(
        "zip_with(filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)), "
        "filter(ends, (stop, i) -> coalesce(get(starts, i + 1) > stop, true)), "
        "(start, stop) -> named_struct('start', start, 'end', stop))"
    )
