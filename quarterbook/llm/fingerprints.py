"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in DataFrame functions only.

Every run of `gram` tokens is hashed, and of every `window` consecutive hashes the smallest is kept, with its
position. Two texts that share a passage of `gram + window - 1` tokens are then sure to share a kept hash, while only
about 2 / (`window` + 1) of all hashes are kept. Case and the amount of white space make no difference.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quarterbook.functions.arrays import let
from quarterbook.llm.neighbours import circular_lead, drop_overlap_rows
from quarterbook.llm.texts import NON_SPACE

GRAM = 4
WINDOW = 8

# A token is a word. Cutting long ones gives scripts that are written without spaces more than one token per line.
TOKEN = NON_SPACE + "{1,24}+"


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Add to every row the `fingerprint` of its whole `text`, as `winnow` defines it. Nothing is shuffled."""
    return docs.withColumn("fingerprint", winnow(col("text"), gram, window))


def compare_with_revisions(
    in_order: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """For `neighbours.in_id_order` rows with a `text` and an `edited_text`, tell how much of each text survived.

    Adds both `fingerprint` and `edited_fingerprint`, their likeness `near_edited` and, as the yardstick of what an
    unrelated text scores, the likeness `near_next` to the next document.
    """
    edited = winnow(col("edited_text"), gram, window)
    both = fingerprint_documents(in_order, gram, window).withColumn(
        "edited_fingerprint", edited
    )
    own = col("fingerprint.hash")
    near = {
        "near_edited": fingerprint_similarity(own, col("edited_fingerprint.hash")),
        "near_next": fingerprint_similarity(own, circular_lead(own)),
    }
    return drop_overlap_rows(both.withColumns(near))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept (`position`, `hash`) pairs in text order. Positions count tokens from 0.

    Of equal smallest hashes in a window, the rightmost is kept. A text that is shorter than a gram has one gram,
    and one that is shorter than a window one window. A text that is null or blank has an empty fingerprint.
    """
    if gram < 1 or window < 2:
        raise ValueError(
            "A gram needs at least one token and a window at least two grams."
        )
    tie_mask = (1 << (window - 1).bit_length()) - 1
    tokens = transform(
        regexp_extract_all(lower(text), lit(TOKEN), 0), lambda token: xxhash64(token)
    )
    hashes = let(
        coalesce(tokens, array()), lambda known: _gram_hashes(known, gram, ~tie_mask)
    )
    return let(hashes, lambda known: _window_minima(known, window, tie_mask))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of the `hash` arrays of two fingerprints; 1 if both are empty."""
    shared = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(shared, lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """The fingerprint as comma-separated `position:hash`, the hash in hexadecimal."""
    pairs = transform(
        fingerprint, lambda kept: concat_ws(":", kept["position"], F.hex(kept["hash"]))
    )
    return array_join(pairs, ",")


def _gram_hashes(tokens: Column, gram: int, mask: int) -> Column:
    """The rolling hash `h' = (h ^ leaving << gram - 1) << 1 ^ entering`, unrolled so that no state is carried."""

    def hash_at(padded: Column, first: Column) -> Column:
        members = (get(padded, first + offset) for offset in range(gram))
        return reduce(
            lambda rolled, entering: shiftleft(rolled, 1).bitwiseXOR(entering), members
        ).bitwiseAND(mask)

    filled = concat(tokens, array_repeat(lit(0).cast("long"), gram - size(tokens)))
    return let(
        filled,
        lambda padded: transform(
            _window_starts(tokens, gram), lambda first: hash_at(padded, first)
        ),
    )


def _window_minima(hashes: Column, window: int, tie_mask: int) -> Column:
    """The hashes' lowest bits are free. With the distance to the window's end in them, one `least` settles ties."""

    def chosen(first: Column) -> Column:
        keys = (
            get(hashes, first + offset).bitwiseOR(window - 1 - offset)
            for offset in range(window)
        )
        return first + (window - 1) - least(*keys).bitwiseAND(tie_mask).cast("int")

    positions = array_distinct(transform(_window_starts(hashes, window), chosen))
    return transform(
        positions,
        lambda at: struct(at.alias("position"), get(hashes, at).alias("hash")),
    )


def _window_starts(items: Column, span: int) -> Column:
    """Where a run of `span` items can begin: at least at 0, unless there are no items."""
    starts = sequence(lit(0), greatest(size(items) - span, lit(0)))
    return when(size(items) > 0, starts).otherwise(array())
