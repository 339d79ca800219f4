"""Prefilter for the similarity join, which rules out matches for most documents without shuffling text.

If a document shares no more subsets with the whole corpus than it has spare segments, it cannot match any single
document. Only twelve bytes per subset are shuffled, packed by bucket. A subset that repeats within a chunk of texts
is already known to be shared and is emitted once, so frequent subsets do not cause bucket skew.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from quarterbook.core.storage import materialize, materialized
from quarterbook.llm.pigeonhole import SizeBands
from quarterbook.llm.shingles import build_shingle_sets
from quarterbook.llm.texts import to_single_row_list, chunk_batches, segment_ids

_TEXT_BYTES_PER_BUCKET = 32 << 20
_TEXT_BYTES_PER_CHUNK = 2 << 20
_DIGEST_BYTES = 16
_POSTING_DTYPE = np.dtype([("doc_id", "<i8"), ("key", "<u4")])

# A posting key packs 30 bits of the signature with these two flags. Key collisions only cause false positives.
_LOWER_BAND, _COUNTED = 1, 2

# `own` and `lower` are the shared subset counts minus the spare segments, for a document's own and lower band.
_CHUNK_SCHEMA = (
    "documents array<struct<doc_id: bigint, n_shingles: bigint, digest: binary, own: bigint, lower: bigint>>, "
    "buckets array<struct<bucket: bigint, postings: binary>>"
)


def prefilter_documents(
    docs: DataFrame, shingle_size: int, bands: SizeBands
) -> DataFrame:
    """Return `n_rows`, `n_shingles`, the text `digest` and a `may_link` flag (may have a match) for each `doc_id`.

    If an id has several distinct texts, the one with the most shingles is used, with ties going to the greatest digest.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        num_partitions,
        (docs.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // _TEXT_BYTES_PER_BUCKET,
    )

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_chunk(chunk, shingle_size, bands, num_buckets)
            for chunk in chunk_batches(batches, _TEXT_BYTES_PER_CHUNK)
        )

    with materialized(docs.mapInArrow(pack_chunks, _CHUNK_SCHEMA)) as chunks:
        by_bucket = chunks.select(inline("buckets")).groupBy("bucket")
        shared_postings = by_bucket.applyInArrow(
            _find_shared_postings, "doc_id bigint, in_lower boolean"
        )
        cross_chunk_counts = shared_postings.groupBy("doc_id").agg(
            expr("count_if(NOT in_lower) AS more_own"),
            expr("count_if(in_lower) AS more_lower"),
        )
        documents = (
            chunks.select(inline("documents"))
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_rows"),
                F.max(struct("n_shingles", "digest", "own", "lower")).alias("fullest"),
            )
        )
        shares_enough_subsets = "fullest.own + coalesce(more_own, 0) > 0 OR fullest.lower + coalesce(more_lower, 0) > 0"
        may_link = f"fullest.n_shingles > 0 AND ({shares_enough_subsets}) AS may_link"
        doc_stats = documents.join(cross_chunk_counts, "doc_id", "left")
        return materialize(
            doc_stats.selectExpr(
                "doc_id", "n_rows", "fullest.n_shingles", "fullest.digest", may_link
            )
        )


def text_digest(text: Column) -> Column:
    """Compute the same text `digest` as `prefilter_documents`. Null is hashed as the empty string."""
    return substring(
        unhex(sha2(coalesce(text.cast("binary"), lit(b"")), 256)), 1, _DIGEST_BYTES
    )


def _pack_chunk(
    chunk: pa.RecordBatch, shingle_size: int, bands: SizeBands, num_buckets: int
) -> pa.RecordBatch:
    """Pack a chunk's document statistics and per-bucket postings into a single row."""
    sets = build_shingle_sets(chunk["text"], shingle_size)
    set_indices, entry_bands, is_lower = bands.entries(sets.sizes)
    signatures, _ = bands.subsets(sets, set_indices, entry_bands)
    entry_indices = segment_ids(bands.segments[entry_bands])
    codes, signatures = pd.factorize(signatures)
    is_duplicate = np.bincount(codes) > 1

    excess_counts = np.zeros((2, len(chunk)), np.int64)
    local_shared_counts = np.bincount(
        entry_indices[is_duplicate[codes]], minlength=len(set_indices)
    )
    excess_counts[is_lower, set_indices] = local_shared_counts - bands.spare_segments(
        sets.sizes[set_indices], entry_bands
    )
    digests = [
        hashlib.sha256(text.as_buffer() or b"").digest()[:_DIGEST_BYTES]
        for text in chunk["text"]
    ]
    documents = pa.StructArray.from_arrays(
        [chunk["doc_id"], sets.sizes, pa.array(digests, pa.binary()), *excess_counts],
        ["doc_id", "n_shingles", "digest", "own", "lower"],
    )

    entry_by_signature = np.empty(len(signatures), np.int64)
    entry_by_signature[codes] = entry_indices
    postings = np.empty(len(signatures), _POSTING_DTYPE)
    postings["doc_id"] = chunk["doc_id"].to_numpy()[set_indices[entry_by_signature]]
    postings["key"] = (
        (signatures >> 34 << 2).view(np.int64)
        | is_lower[entry_by_signature] * _LOWER_BAND
        | is_duplicate * _COUNTED
    )
    bucket_ids = (signatures % np.uint64(num_buckets)).view(np.int64)
    order = bucket_ids.argsort(stable=True)
    unique_bucket_ids, starts = np.unique(bucket_ids[order], return_index=True)
    blobs = pa.array(
        [part.tobytes() for part in np.split(postings[order], starts)[1:]], pa.binary()
    )
    bucket_postings = pa.StructArray.from_arrays(
        [unique_bucket_ids, blobs], ["bucket", "postings"]
    )
    return pa.record_batch(
        {
            "documents": to_single_row_list(documents),
            "buckets": to_single_row_list(bucket_postings),
        }
    )


def _find_shared_postings(bucket: pa.Table) -> pa.Table:
    """Return postings whose subset also occurs in another chunk, excluding those already counted in their own chunk."""
    postings = np.frombuffer(b"".join(bucket["postings"].to_pylist()), _POSTING_DTYPE)
    keys = postings["key"]
    newly_shared = postings[
        pd.Index(keys >> 2).duplicated(keep=False) & (keys & _COUNTED == 0)
    ]
    return pa.table(
        {
            "doc_id": newly_shared["doc_id"].copy(),
            "in_lower": newly_shared["key"] & _LOWER_BAND != 0,
        }
    )
