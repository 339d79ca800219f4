"""Split CSV files into chunks so that a large file can be processed by multiple tasks.

A chunk is a standalone CSV file: the source file's header followed by consecutive, complete records. In addition to
`source_file` and `payload`, it has `piece_start`, the offset for its line numbers, and `is_utf8`, which applies to
the entire file and is null if the file was not split.
"""

import codecs
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    last,
    lead,
    length,
    lit,
    posexplode_outer,
    when,
)

from quarterbook.core.tasks import flat_map_rows
from quarterbook.core.tuning import get_parallelism, repartition_across_cores
from quarterbook.functions.csv_text import (
    EMPTY_LINES,
    QUOTED,
    RECORD,
    SEPARATORS,
    MULTIPLE_COLUMNS,
    first_record,
    split_record_chunks,
)
from quarterbook.sources.csv_files import with_dialect
from quarterbook.sources.file_tree import FileTree
from quarterbook.sources.tree_access import TreeAccess

CHUNK_BYTES = 4 << 20
CHUNK_RECORDS = 10_000

_BYTES_PER_TASK = 256 << 20

# In these patterns, '{0}' is a placeholder for the separator.
_HEADER_PATTERN = f"{EMPTY_LINES}(?:{RECORD})?"
# Match text up to the first unterminated quoted cell, and a single complete record, respectively.
_BALANCED_QUOTES_PATTERN = rf'(?:[^"]++|(?<=[^{{0}}\n])"|{QUOTED})*+'
_COMPLETE_RECORD_PATTERN = rf'(?:[^"\n]++|(?<=[^{{0}}\n])"|{QUOTED})*+\n'


def split_into_chunks(
    files: DataFrame, piece_bytes: int = CHUNK_BYTES, piece_records: int = CHUNK_RECORDS
) -> DataFrame:
    """Split payloads larger than `piece_bytes` and repartition their chunks evenly. Other files are not shuffled."""
    text, separator, index = (col(name) for name in ("text", "separator", "index"))
    is_large = coalesce(length("payload"), lit(0)) > piece_bytes
    split_files_df = with_dialect(files.where(is_large)).select(
        "source_file",
        concat(first_record(text, separator), lit("\r\n")).alias("header"),
        split_record_chunks(text, separator, piece_records).alias("runs"),
    )
    # The chunks in `runs` are decoded text, and the first one already includes the header.
    chunks_df = split_files_df.select(
        "*", posexplode_outer("runs").alias("index", "run")
    ).select(
        "source_file",
        when(index > 0, index * piece_records - 1).otherwise(0).alias("piece_start"),
        when(index.isNotNull(), True).alias("is_utf8"),
        when(index > 0, concat("header", "run"))
        .otherwise(col("run"))
        .cast("binary")
        .alias("payload"),
    )
    small_files_df = files.where(~is_large).select(
        "source_file", lit(0).alias("piece_start"), "payload"
    )
    return repartition_across_cores(
        chunks_df, "source_file", "piece_start"
    ).unionByName(small_files_df, allowMissingColumns=True)


def read_tree_chunks(
    tree: FileTree, listing: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the listed files in chunks, so no task reads an entire large file. `listing` should be materialized.

    A line break is a valid split point only outside quotes, which depends on all the preceding text. Each block of
    a large file is therefore first scanned in parallel for both possible initial states: outside and inside a
    quoted cell. A window over the scan results then resolves each block's actual state.

    Here `piece_start` is a byte offset, so line numbers increase within a file but have gaps between chunks.
    """
    access = tree.access()
    size = col("size_bytes")
    total_bytes, max_file_bytes = (
        listing.agg(F.sum(size), F.max(size)).fillna(0).first()
    )
    num_partitions = max(get_parallelism(tree.spark), total_bytes // _BYTES_PER_TASK)
    chunks_df = listing.where(size <= piece_bytes).select(
        "source_file",
        "location",
        lit(0).cast("long").alias("start"),
        size.alias("end"),
        lit(b"").alias("header"),
        lit(None).cast("boolean").alias("is_utf8"),
    )
    if max_file_bytes > piece_bytes:
        chunks_df = chunks_df.unionByName(
            _blocks_to_chunks(
                _scan_blocks(
                    access,
                    listing.where(size > piece_bytes),
                    piece_bytes,
                    num_partitions,
                )
            )
        )
    schema = "source_file string, piece_start bigint, is_utf8 boolean, payload binary"
    return flat_map_rows(
        chunks_df.repartition(num_partitions, "source_file", "start"),
        partial(_read_chunk, access),
        schema,
    )


def _scan_blocks(
    access: TreeAccess, large_files: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    blocks_df = flat_map_rows(
        repartition_across_cores(
            large_files.select("source_file", "location", "size_bytes"), "source_file"
        ),
        partial(_list_blocks, access, block_bytes),
        "source_file string, location string, header binary, separator string, position bigint",
    )
    return flat_map_rows(
        blocks_df.repartition(num_partitions, "source_file", "position"),
        partial(_scan_block, access, block_bytes),
        "source_file string, location string, header binary, start bigint, end bigint, is_utf8 boolean, "
        "open_after_closed int, open_after_open int, can_close boolean, next_record bigint",
    )


def _blocks_to_chunks(blocks: DataFrame) -> DataFrame:
    """Convert scanned blocks to chunk ranges. The windows hold one small row per block, 256 per gigabyte of a file."""
    file_window = Window.partitionBy("source_file")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    open_after_closed = col("open_after_closed")
    open_after_open = col("open_after_open")

    # Each block sets, toggles or preserves the quote state, so count the toggles since the state was last set.
    blocks = blocks.withColumn(
        "flips", count_if(open_after_closed > open_after_open).over(preceding_window)
    )
    base_state = last(
        when(open_after_closed == open_after_open, open_after_closed - col("flips")),
        ignorenulls=True,
    ).over(preceding_window)
    starts_in_quotes = (coalesce(base_state, lit(0)) + col("flips")) % 2 == 1
    # A quote that is never closed in the rest of the file is treated as literal text.
    has_closing_quote = col("start") <= F.max(
        when(col("can_close"), col("start"))
    ).over(file_window)

    split_points_df = blocks.select(
        "source_file",
        "location",
        when(starts_in_quotes & has_closing_quote, col("next_record"))
        .otherwise(col("start"))
        .alias("start"),
        F.max("end").over(file_window).alias("end"),
        "header",
        bool_and("is_utf8").over(file_window).alias("is_utf8"),
    )
    return split_points_df.dropna(subset="start").withColumn(
        "end", coalesce(lead("start").over(ordered_window), "end")
    )


def _list_blocks(
    access: TreeAccess,
    block_bytes: int,
    source_file: str,
    location: str,
    size_bytes: int,
) -> Iterator[tuple]:
    with access.open(location) as file:
        first_block = file.read_at(_find_line_end(file, block_bytes, size_bytes), 0)
    text = first_block.removeprefix(codecs.BOM_UTF8)
    separator = next(
        (
            candidate
            for candidate in SEPARATORS
            if _match(MULTIPLE_COLUMNS, candidate, text)
        ),
        SEPARATORS[0],
    )
    header = (
        first_block[
            : len(first_block)
            - len(text)
            + _match(_HEADER_PATTERN, separator, text).end()
        ]
        + b"\n"
    )
    for position in range(0, size_bytes, block_bytes):
        yield source_file, location, header, separator, position


def _scan_block(
    access: TreeAccess,
    block_bytes: int,
    source_file: str,
    location: str,
    header: bytes,
    separator: str,
    position: int,
) -> Iterator[tuple]:
    """Align the block at `position` to line boundaries and yield its byte range, UTF-8 validity and quote states."""
    with access.open(location) as file:
        limit = position + block_bytes
        start = (
            _find_line_end(file, position, min(limit + 1, file.size()))
            if position
            else 0
        )
        if start > limit:
            return
        end = _find_line_end(file, limit, file.size())
        text = file.read_at(end - start, start)
    text_outside_quotes = text if position else text.removeprefix(codecs.BOM_UTF8)
    text_inside_quotes = b'"' + text
    ends_in_quotes = [
        int(_match(_BALANCED_QUOTES_PATTERN, separator, variant).end() < len(variant))
        for variant in (text_outside_quotes, text_inside_quotes)
    ]
    can_close = _match(QUOTED, separator, text_inside_quotes) is not None
    record_match = _match(_COMPLETE_RECORD_PATTERN, separator, text_inside_quotes)
    next_record = start + record_match.end() - 1 if record_match else None
    yield source_file, location, header, start, end, _is_utf8(
        text
    ), *ends_in_quotes, can_close, next_record


def _read_chunk(
    access: TreeAccess,
    source_file: str,
    location: str,
    start: int,
    end: int,
    header: bytes,
    is_utf8: bool | None,
) -> Iterator[tuple]:
    with access.open(location) as file:
        records = file.read_at(end - start, start)
    yield source_file, start, is_utf8, header + records if start else records


def _find_line_end(file: BinaryIO, position: int, limit: int) -> int:
    """Return the offset just past the first line feed in [`position`, `limit`), or `limit` if there is none."""
    buffer_size = 1 << 16
    for start in range(position, limit, buffer_size):
        newline_index = file.read_at(min(buffer_size, limit - start), start).find(b"\n")
        if newline_index >= 0:
            return start + newline_index + 1
    return limit


def _match(template: str, separator: str, text: bytes) -> re.Match | None:
    return re.match(template.format(separator).encode(), text)


def _is_utf8(text: bytes) -> bool:
    try:
        text.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True
