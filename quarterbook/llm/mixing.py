"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

A source has the quotient weight/1 for its first block, weight/3 for its second, and so on, up to its epoch limit.
Blocks are assigned to shards in descending quotient order across all sources. Every shard therefore has a whole
number of blocks from each source, and a training run that stops after any shard has seen the right mixture.

The seed determines which words fill those blocks. It shuffles each source's documents and picks a starting block,
from which blocks are read sequentially with wraparound. As a result, no word is repeated until the rest of its
source has been used, and at most two documents per source are partially sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.ordering import SortedGroups, with_position
from quarterbook.core.storage import materialize
from quarterbook.core.tuning import repartition_across_cores
from quarterbook.llm.texts import NON_SPACE

MAX_BLOCK_WORDS = 2048

_BLOCKS_PER_SOURCE = 512
_QUOTIENTS_PER_ROW = 1 << 16
_DOCUMENT_COLUMNS = ["doc_id", "source", "size"]


@dataclass(frozen=True)
class MixPlan:
    """A data mixture plan, computed without shuffling any text.

    documents: `doc_id`, `source` and `size` in words.
    sources: `source`, `source_size`, `weight` and `target` in words.
    quotas: the `quota` of blocks per `shard` and `source`, starting at `first_block`.
    pieces: the words `word_start` to `word_end` (exclusive) of `doc_id` that fill a `source`'s `block` in a `shard`.
    """

    block_words: int
    documents: DataFrame
    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with the number of words `taken` from each (including repeats) and its source's statistics."""
        piece_sizes = self.pieces.select(
            *_DOCUMENT_COLUMNS, (col("word_end") - col("word_start")).alias("taken")
        )
        by_document = piece_sizes.unionByName(
            self.documents.withColumn("taken", lit(0))
        ).groupBy(_DOCUMENT_COLUMNS)
        return skew_aware_join(
            by_document.agg(F.sum("taken").alias("taken")), self.sources, ["source"]
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of `docs` as many times as the plan samples it, rounded to whole documents."""
        copies = (
            self.usage()
            .where("size > 0")
            .select(*_DOCUMENT_COLUMNS, expr("int(round(taken / size)) AS copies"))
        )
        rows = docs.select(
            "doc_id", "source", word_count().alias("size"), struct("*").alias("row")
        )
        sampled = skew_aware_join(
            rows, materialize(copies.where("copies > 0")), _DOCUMENT_COLUMNS, "inner"
        )
        return sampled.select(inline(array_repeat("row", col("copies"))))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_ratio` times the word count of `docs`, using the (`source`, `weight`) rows in `weights`.

    No word is sampled more than `max_epochs` times; a source's shortfall is redistributed to the others by weight.
    Each block has `block_words` words, except a source's last available block. The default is 2,048, or less if the
    average source would get too few blocks to come close to its target.

    Null is treated as a regular source. Sources without a positive weight and texts that are null or have no words
    contribute nothing. Duplicate rows count once. Tied quotients are resolved in source order, nulls last.
    """
    documents = materialize(
        docs.select("doc_id", "source", word_count().alias("size")).distinct()
    )
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = skew_aware_join(
        source_sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
    )
    sources = materialize(
        weighted.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    source_count, total_words = sources.agg(
        count("*"), coalesce(F.sum("source_size"), lit(0))
    ).first()

    budget = budget_ratio * total_words
    block_words = block_words or min(
        max(int(budget / max(source_count, 1) / _BLOCKS_PER_SOURCE), 1), MAX_BLOCK_WORDS
    )
    capacity = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    words_per_weight = _words_per_weight(sources, capacity, budget)
    sources = sources.withColumn(
        "target", least(capacity, col("weight") * words_per_weight)
    )

    max_blocks = ceil(capacity / block_words)
    target_blocks = when(col("target") >= capacity, max_blocks).otherwise(
        col("target") / block_words
    )
    total_blocks = round(
        sources.agg(F.sum(target_blocks.cast("decimal(30,6)"))).first()[0] or 0
    )
    quotas = materialize(
        apportion(
            sources.withColumn("blocks", max_blocks), total_blocks, blocks_per_shard
        )
    )
    pieces = _select_blocks(
        documents, sources.withColumn("supply", capacity), quotas, block_words, seed
    )
    return MixPlan(block_words, documents, sources, quotas, pieces)


def apportion(
    sources: DataFrame, total_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate blocks by highest Sainte-Laguë quotient of `weight`, capped at `blocks` per `source`.

    Returns `shard`, `source`, `quota` and `first_block`, the number of blocks allocated to the source in earlier shards.
    """
    last_block = col("blocks") - 1
    ranges = sources.where("blocks > 0").withColumn(
        "first", explode(sequence(lit(0), last_block, lit(_QUOTIENTS_PER_ROW)))
    )
    block = explode(
        sequence("first", least(col("first") + _QUOTIENTS_PER_ROW - 1, last_block))
    )
    candidates = repartition_across_cores(ranges, "source", "first").select(
        "source", "weight", block.alias("block")
    )
    quotient = col("weight") / (2 * col("block") + 1)
    allocated = with_position(
        candidates, [], [quotient.desc(), asc_nulls_last("source"), "block"]
    ).where(f"position <= {total_blocks}")
    return allocated.groupBy(
        expr(f"(position - 1) DIV {blocks_per_shard:d}").alias("shard"), "source"
    ).agg(count("*").alias("quota"), F.min("block").alias("first_block"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign the values of `weight_cycle` round-robin to the sources, in code point order with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    cycle_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source", get(lit(list(weight_cycle)), cycle_index).alias("weight")
    )


def word_count() -> Column:
    """Return the number of whitespace-separated words in `text`, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(f"{NON_SPACE}+")), lit(0)).cast("long")


def _words_per_weight(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Compute words per unit of weight, redistributing shortfalls until no further source is exhausted (water-filling)."""
    rate = 0.0
    while True:
        is_exhausted = col("weight") * rate >= capacity
        exhausted_words, remaining_weight = sources.agg(
            F.sum(when(is_exhausted, capacity).otherwise(0)),
            F.sum(when(~is_exhausted, col("weight").cast("decimal(38,18)"))).cast(
                "double"
            ),
        ).first()
        if (
            not remaining_weight
            or (next_rate := (budget - exhausted_words) / remaining_weight) <= rate
        ):
            return rate
        rate = next_rate


def _select_blocks(
    documents: DataFrame,
    sources: DataFrame,
    quotas: DataFrame,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Fill each source's blocks by cycling through its documents in seeded random order.

    Offsets are measured in words from the start of the source's first block.
    """
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id", "size"]
    ordered_docs = SortedGroups.sort(
        documents.where("size > 0"), ["source"], sort_keys
    ).with_running_sum("end", col("size"))
    block_counts = quotas.groupBy("source").agg(F.sum("quota").alias("won"))
    read_ranges = skew_aware_join(sources, block_counts, ["source"], "inner").select(
        "source",
        "source_size",
        (
            pmod(xxhash64(lit(seed), "source"), ceil(col("source_size") / block_words))
            * block_words
        ).alias("origin"),
        least(col("won") * block_words, "supply").alias("length"),
    )
    doc_occurrences = (
        skew_aware_join(
            ordered_docs.rows, materialize(read_ranges), ["source"], "inner"
        )
        .withColumn(
            "lap", expr("explode(sequence(0, (origin + length - 1) DIV source_size))")
        )
        .withColumn("offset", expr("lap * source_size + `end` - size - origin"))
        .where("offset + size > 0 AND offset < length")
    )
    pieces = doc_occurrences.withColumn(
        "block",
        expr(
            f"explode(sequence(greatest(offset, 0) DIV {block_words}, (least(offset + size, length) - 1) DIV {block_words}))"
        ),
    ).selectExpr(
        *_DOCUMENT_COLUMNS,
        "block",
        f"greatest(block * {block_words} - offset, 0) AS word_start",
        f"least((block + 1) * {block_words} - offset, length - offset, size) AS word_end",
    )
    block_expr = "explode(sequence(first_block, first_block + quota - 1)) AS block"
    shard_blocks = repartition_across_cores(quotas, "shard", "source").selectExpr(
        "shard", "source", block_expr
    )
    # Force a sort-merge join: Spark would estimate the exploded size from `quotas` and broadcast `shard_blocks`.
    return skew_aware_join(
        pieces, shard_blocks.hint("merge"), ["source", "block"], "inner"
    )
