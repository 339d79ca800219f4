"""Near-duplicate grouping with an exact Jaccard self-join on word shingles, using the `pigeonhole` partition filter.

1. `subset_sieve` filters out documents that cannot match, and exact duplicates are reduced to one canonical document.
2. Subset signatures are counted. Each entry's *probes* are its rarest ones, enough that any match shares at least one.
3. Similar entries are assigned to the same *cell*, a bucket of bounded size. A large cluster of near duplicates
   spans many cells. A task indexes one cell, generates candidates using the cheapest allocation and verifies them.
4. Entries are routed to other cells that contain one of their probes. The first pass routes only the pivot of each
   large cluster, which connects its cells. The second routes the rest, but only to probe larger groups than their own.

Members of the same group are never compared again, so the cost is linear in the number of near duplicates. Only a
document that narrowly misses the threshold for a cluster has to be compared against all of that cluster's cells.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    mode,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quarterbook.core.graphs import connected_components, repartition_edges
from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize, workspace
from quarterbook.llm.pigeonhole import SizeBands, sum_match_weights, find_spanning_links
from quarterbook.llm.shingles import ShingleSets, build_shingle_sets
from quarterbook.llm.subset_sieve import prefilter_documents, text_digest
from quarterbook.llm.texts import chunk_batches, limit_arrow_batch_size

CELL_SHINGLES = 200_000

_MAX_ENTRIES_PER_CELL = 500
_PROBE_BATCH_BYTES = 2 << 20
_ENTRY_KEYS = ["doc_id", "band"]

Materializer = Callable[[DataFrame], DataFrame]

# (band, rows with an entry in that band, number of indexed rows, index of the first probe row) -> result rows.
CellJoin = Callable[[int, list[dict], int, int], Iterable[tuple[int, int]]]


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    cell_shingles: int = CELL_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Group documents by linking pairs whose `width`-word shingle sets have Jaccard similarity of at least `percent`.

    Returns one row per `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.
    There are no false positives or false negatives, and the threshold is inclusive. Texts that are null or have no
    words never match. Rows that share an id are treated as one document and counted in `n_rows`; if their texts
    differ, the one with the most shingles is used and identified by `digest`. Rows with a null id are dropped.
    `cell_shingles` controls memory use per task and does not affect the result.

    `count_links` adds `n_links`, the exact number of other documents that each one matches. No pairs are shuffled or
    stored for this and exact duplicates add no cost, but every matching pair of distinct texts must be verified.
    """
    bands = SizeBands(percent)
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), col("text").cast("binary")
    )
    with workspace(docs.sparkSession) as hold:
        documents = hold(_with_canonical_id(prefilter_documents(docs, width, bands)))
        candidate_docs = documents.where("may_link AND doc_id = first_copy")
        single_row_docs = docs.join(
            hold(candidate_docs.where("n_rows = 1").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        texts = hold(_union_deduplicated_rows(single_row_docs, docs, candidate_docs))
        entries = hold(
            _assign_cells(
                hold(_build_candidate_entries(hold(_postings(texts, width, bands)))),
                cell_shingles,
            )
        )

        ungrouped = entries.withColumns(
            {"root": col("doc_id"), "rank": (~col("is_pivot")).cast("int")}
        )
        link_fn = partial(_link_groups, width, bands)
        links = _join_cells(
            ungrouped, _visits(ungrouped, hold), texts, link_fn, within_cells=True
        ).toDF("node", "root")
        groups = hold(connected_components(repartition_edges(hold(links))))

        grouped = hold(_with_group_rank(entries, groups))
        build_side, probe_side = _replicate_skewed_cells(
            grouped, hold(_visits(grouped, hold)), cell_shingles
        )
        links = _join_cells(
            build_side, probe_side, texts, link_fn, within_cells=False
        ).toDF("node", "root")
        groups = connected_components(repartition_edges(groups.union(hold(links))))

        per_text = groups.withColumnRenamed("node", "doc_id")
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(root, first_copy) AS component_id",
            "n_rows",
            "digest",
        ]
        if count_links:
            link_counts = _count_links(
                documents,
                entries,
                texts,
                partial(_count, width, bands),
                cell_shingles,
                hold,
            )
            per_text = link_counts.join(per_text, "doc_id", "left")
            columns.append("coalesce(n_links, 0) AS n_links")
        with_roots = skew_aware_join(
            documents,
            per_text.withColumnRenamed("doc_id", "first_copy"),
            ["first_copy"],
        )
        return materialize(with_roots.selectExpr(*columns))


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row with the smallest id per group from `find_near_duplicate_groups`, plus all rows with a null id."""
    duplicates = groups.where("doc_id != component_id OR n_rows > 1")
    single_row_docs = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return _union_deduplicated_rows(
        single_row_docs, docs, groups.where("doc_id = component_id")
    )


def _union_deduplicated_rows(
    single: DataFrame, docs: DataFrame, documents: DataFrame
) -> DataFrame:
    """Union `single` with one row of `docs` per multi-row document in `documents`, selected by text digest."""
    multi_row_docs = documents.where("n_rows > 1")
    if multi_row_docs.isEmpty():
        return single
    condition = (docs["doc_id"] == multi_row_docs["doc_id"]) & (
        text_digest(docs["text"]) == multi_row_docs["digest"]
    )
    return single.union(
        docs.join(multi_row_docs, condition, "left_semi").dropDuplicates(["doc_id"])
    )


def _with_canonical_id(documents: DataFrame) -> DataFrame:
    """Add `first_copy`, the smallest id with identical text. Documents with no words keep their own id."""
    by_text = documents.where("may_link").groupBy("digest")
    canonical_ids = by_text.agg(
        F.min("doc_id").alias("first_copy"), F.count("*").alias("n")
    )
    joined = skew_aware_join(documents, canonical_ids.where("n > 1"), ["digest"])
    return joined.withColumn("first_copy", coalesce("first_copy", "doc_id")).drop("n")


def _postings(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return signature postings, one row per entry and segment."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = build_shingle_sets(chunk["text"], width)
            doc_indices, entry_bands, _ = bands.entries(sets.sizes)
            entries = {
                "doc_id": chunk["doc_id"].to_numpy()[doc_indices],
                "band": entry_bands,
                "size": sets.sizes[doc_indices],
                "spare": bands.spare_segments(sets.sizes[doc_indices], entry_bands),
            }
            columns = {
                name: values.repeat(bands.segments[entry_bands])
                for name, values in entries.items()
            }
            yield pa.record_batch(
                columns
                | {
                    "signature": bands.subsets(sets, doc_indices, entry_bands)[0].view(
                        np.int64
                    )
                }
            )

    return texts.mapInArrow(
        build_postings,
        "doc_id bigint, band bigint, size bigint, spare bigint, signature bigint",
    )


def _build_candidate_entries(postings: DataFrame) -> DataFrame:
    """Return the entries that may have a match, with `probes`, cluster `anchor` and typicality score `typical`.

    This is a prefix filter: all entries sort their signatures in the same order, rarest first, and drop the last
    `spare`, so two matching entries both retain their rarest shared signature. The anchor is the document in which
    the most shared signatures first occur; it only affects cell assignment.
    """
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("cost"), F.min("doc_id").alias("first")
    )
    shared = skew_aware_join(
        postings, signature_stats.where("cost > 1"), ["signature"], "inner"
    ).repartition("doc_id")
    entries = shared.groupBy(*_ENTRY_KEYS, "size", "spare").agg(
        sort_array(collect_list(struct("cost", "signature")))["signature"].alias(
            "shared"
        ),
        mode("first", deterministic=True).alias("anchor"),
        F.sum("cost").alias("typical"),
    )
    probes = expr("slice(shared, 1, size(shared) - spare)").alias("probes")
    return entries.where("size(shared) > spare").select(
        *_ENTRY_KEYS, "size", "anchor", "typical", probes
    )


def _assign_cells(entries: DataFrame, cell_shingles: int) -> DataFrame:
    """Salt large clusters across as many cells as they need, and hash small clusters into shared cells unsplit."""
    load = _cell_load(cell_shingles)
    n_shared_cells = (entries.agg(load).first()[0] or 0) // cell_shingles + 1
    clusters = entries.groupBy("band", "anchor").agg(
        load.alias("volume"),
        F.max(struct("typical", "doc_id"))["doc_id"].alias("pivot"),
    )
    joined = skew_aware_join(
        entries, clusters.where(col("volume") > cell_shingles / 8), ["band", "anchor"]
    )
    salt = pmod(xxhash64("doc_id"), ceil(col("volume") / cell_shingles))
    salted_cell = xxhash64("band", "anchor", salt)
    shared_cell = xxhash64("band", pmod(xxhash64("anchor"), n_shared_cells))
    cell = when(col("volume").isNull(), shared_cell).otherwise(salted_cell)
    return joined.select(
        *_ENTRY_KEYS,
        "size",
        "probes",
        cell.alias("cell"),
        expr("doc_id <=> `pivot` AS is_pivot"),
    )


def _cell_load(cell_shingles: int) -> Column:
    """Sum entry sizes in shingles, applying a minimum size to bound the number of entries per cell."""
    return F.sum(greatest("size", lit(cell_shingles // _MAX_ENTRIES_PER_CELL)))


def _with_group_rank(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the `root` of each entry's group, and a `rank` that orders all groups by size and then by root."""
    with_roots = skew_aware_join(
        entries, groups.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    with_sizes = skew_aware_join(
        with_roots.withColumn("root", coalesce("root", "doc_id")),
        groups.groupBy("root").count(),
        ["root"],
    )
    return with_sizes.withColumn(
        "rank", expr(f"cast(coalesce(count, 0) AS decimal(16)) * {1 << 64} + root")
    ).drop("count")


def _visits(entries: DataFrame, hold: Materializer) -> DataFrame:
    """Pair each entry with every other `cell` in which an entry of higher `rank` shares one of its probes.

    Top-ranked probes are filtered out before the join with the cells, so the largest group adds no work to it.
    """
    probes = entries.select(
        *_ENTRY_KEYS,
        "size",
        "root",
        "rank",
        "cell",
        explode("probes").alias("signature"),
    )
    cell_ranks = hold(
        probes.groupBy("signature", col("cell").alias("host")).agg(
            F.max("rank").alias("host_rank")
        )
    )
    signature_stats = cell_ranks.groupBy("signature").agg(
        F.max("host_rank").alias("top_rank"), F.count("*").alias("hosts")
    )
    lower_ranked = skew_aware_join(
        probes, signature_stats.where("hosts > 1"), ["signature"], "inner"
    ).where("rank < top_rank")
    routed = lower_ranked.join(cell_ranks, "signature").where(
        "rank < host_rank AND cell != host"
    )
    return routed.select(
        *_ENTRY_KEYS, "size", "root", col("host").alias("cell")
    ).distinct()


def _replicate_skewed_cells(
    build_side: DataFrame, probe_side: DataFrame, cell_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return salted build and probe sides, replicating each probed cell once per `cell_shingles` of probe load."""
    replica_counts = probe_side.groupBy("cell").agg(
        ceil(_cell_load(cell_shingles) / cell_shingles).alias("copies")
    )
    replicated = skew_aware_join(
        build_side, replica_counts, ["cell"], "inner"
    ).withColumn("copy", expr("explode(sequence(0, copies - 1))"))
    salted = skew_aware_join(probe_side, replica_counts, ["cell"]).withColumn(
        "copy", pmod(xxhash64("doc_id", "cell"), "copies")
    )
    return tuple(
        df.withColumn("cell", xxhash64("cell", "copy")) for df in (replicated, salted)
    )


def _count_links(
    documents: DataFrame,
    entries: DataFrame,
    texts: DataFrame,
    count: CellJoin,
    cell_shingles: int,
    hold: Materializer,
) -> DataFrame:
    """Compute `n_links` per canonical document. Entries only probe higher cell ids, so each pair is counted once."""
    by_text = documents.where("may_link").groupBy(col("first_copy").alias("doc_id"))
    copy_counts = hold(by_text.agg(F.count("*").alias("n_copies")))
    texts = texts.join(copy_counts, "doc_id")
    ranked = entries.withColumns({"root": col("doc_id"), "rank": col("cell")})
    build_side, probe_side = _replicate_skewed_cells(
        ranked, hold(_visits(ranked, hold)), cell_shingles
    )
    within_cell_counts = _join_cells(
        ranked, probe_side.limit(0), texts, count, within_cells=True
    )
    cross_cell_counts = _join_cells(
        build_side, probe_side, texts, count, within_cells=False
    )
    partial_counts = (
        copy_counts.selectExpr("doc_id", "n_copies - 1 AS n_links")
        .union(within_cell_counts)
        .union(cross_cell_counts)
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))


def _link_groups(
    width: int,
    bands: SizeBands,
    band: int,
    rows: list[dict],
    indexed: int,
    first_probing: int,
) -> Iterable[tuple[int, int]]:
    """Return verified links between the group roots of `rows`."""
    return find_spanning_links(
        _build_shingle_sets(rows, width),
        [row["root"] for row in rows],
        bands,
        band,
        indexed,
        first_probing,
    )


def _count(
    width: int,
    bands: SizeBands,
    band: int,
    rows: list[dict],
    indexed: int,
    first_probing: int,
) -> Iterable[tuple[int, int]]:
    """Return (`doc_id`, match count) for each row that has matches, weighting each match by its `n_copies`."""
    copy_counts = np.array([row["n_copies"] for row in rows])
    match_counts = sum_match_weights(
        _build_shingle_sets(rows, width),
        copy_counts,
        bands,
        band,
        indexed,
        first_probing,
    )
    return (
        (row["doc_id"], n_links)
        for row, n_links in zip(rows, match_counts.tolist())
        if n_links
    )


def _build_shingle_sets(rows: list[dict], width: int) -> ShingleSets:
    return build_shingle_sets(
        pa.array([row["text"] for row in rows], pa.large_binary()), width
    )


def _join_cells(
    build_side: DataFrame,
    probe_side: DataFrame,
    texts: DataFrame,
    join_fn: CellJoin,
    within_cells: bool,
) -> DataFrame:
    """Apply `join_fn` per cell, returning (`id`, `found`). A task buffers one cell and streams its probe rows."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in chunk_batches(batches) for row in chunk.to_pylist())
        for (_, band), cell_rows in groupby(rows, itemgetter("cell", "band")):
            build_rows, results = [], []
            for is_probe_side, side_rows in groupby(cell_rows, itemgetter("visits")):
                if is_probe_side:
                    for probe_batch in _batch_probe_rows(side_rows):
                        results += join_fn(
                            band,
                            build_rows + probe_batch,
                            len(build_rows),
                            len(build_rows),
                        )
                elif len(build_rows := list(side_rows)) > 1 and within_cells:
                    results += join_fn(band, build_rows, len(build_rows), 0)
            yield pa.record_batch(
                [*np.array(results, np.int64).reshape(-1, 2).T], ["id", "found"]
            )

    columns = [*_ENTRY_KEYS, "root", "cell"]
    combined = build_side.select(*columns, lit(False).alias("visits")).union(
        probe_side.select(*columns, lit(True))
    )
    # Set the partition count explicitly: near duplicates compress so well that AQE, which goes by byte size,
    # would coalesce all cells into a few tasks.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_cell = (
        combined.join(texts, "doc_id")
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell", "band", "visits")
    )
    return by_cell.mapInArrow(join_partition, "id bigint, found bigint")


def _batch_probe_rows(probe_rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in probe_rows:
        batch.append(row)
        batch_bytes += len(row["text"])
        if batch_bytes >= _PROBE_BATCH_BYTES or len(batch) >= _MAX_ENTRIES_PER_CELL:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
