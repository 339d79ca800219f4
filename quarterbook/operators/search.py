"""Matching a whole table of searches against all operators, without comparing every pair.

A text that matches a pattern holds every *gram*, a short stretch of characters, of the pattern's literal parts.
Each search therefore picks one of them as its *anchor*, meets only the texts that hold it, and is checked on those.
It picks the gram that the fewest other searches have, so a word that is common to many searches and many texts
does not pair them all. A pattern of wildcards alone has the empty gram, which every text holds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    desc,
    explode,
    expr,
    instr,
    lit,
    map_from_arrays,
    sequence,
    substring,
    when,
)

from quarterbook.core.keyed import keep_first, skew_aware_join
from quarterbook.core.tuning import filter_without_pushdown, repartition_across_cores
from quarterbook.functions.patterns import (
    SEARCH_FIELDS,
    comparable,
    literal_parts,
    matcher,
    matches,
)

SEARCH_KEYS = ("column_name", "pattern")

# The lengths that an anchor may have. Eight digits single out a tax id among tens of millions.
_NGRAM_LENGTHS = [0, 1, 2, 3, 4, 6, 8]
_NGRAM_KEYS = ("column_name", "gram")
_SEARCHABLE_COLUMNS = list(dict.fromkeys(SEARCH_FIELDS.values()))


def build_searchable_operators(operators: DataFrame) -> DataFrame:
    """Each operator's id, tax id, name, state and `amount`, and its `texts` by column name as they are searched."""
    texts = array([comparable(col(name), lit(name)) for name in _SEARCHABLE_COLUMNS])
    return operators.select(
        *_SEARCHABLE_COLUMNS,
        "amount",
        map_from_arrays(lit(_SEARCHABLE_COLUMNS), texts).alias("texts"),
    )


def build_anchored_searches(requests: DataFrame) -> DataFrame:
    """The distinct searches of the requests, each with its anchor as `gram` and its `matcher`.

    `search_id` is the id of the search's first request. It lets the many hits carry a number instead of the term.
    """
    searches = requests.groupBy(*SEARCH_KEYS).agg(
        F.min("request_id").alias("search_id")
    )
    parts = searches.withColumn("text", explode(literal_parts("pattern")))
    longest_fit = array_max(
        F.filter(lit(_NGRAM_LENGTHS), lambda length: length <= F.length("text"))
    )
    grams = _explode_ngrams(parts.withColumn("length", longest_fit)).select(
        "search_id", *_NGRAM_KEYS, "length"
    )
    # Both uses of the grams need the id, so they share one grouping of the requests.
    counted = skew_aware_join(
        grams,
        grams.groupBy(*_NGRAM_KEYS).agg(count("search_id").alias("uses")),
        _NGRAM_KEYS,
    )
    anchors = keep_first(
        counted, ["search_id"], col("length") == 0, "uses", desc("length"), "gram"
    )
    return searches.join(anchors.select("search_id", "gram"), "search_id").withColumn(
        "matcher", matcher("pattern")
    )


def find_matching_operators(searchable: DataFrame, anchored: DataFrame) -> DataFrame:
    """One row per `search_id` and operator that it finds. Both inputs should be stored.

    Texts are cut only into the grams that some search is anchored on: at most seven lengths of four columns.
    """
    needed = anchored.select("column_name", F.length("gram")).distinct().collect() or [
        (_SEARCHABLE_COLUMNS[0], 0)
    ]
    cuts = ", ".join(
        f"named_struct('column_name', '{name}', 'length', {length})"
        for name, length in sorted(needed)
    )
    texts = repartition_across_cores(searchable, "operator_id").select(
        "operator_id", "texts", expr(f"inline(array({cuts}))")
    )
    grams = _explode_ngrams(
        texts.withColumn("text", expr("texts[column_name]")).drop("texts")
    ).drop("text")
    # As an outer join this always runs along the grams, in many tasks, and never along the few searches.
    candidates = filter_without_pushdown(
        skew_aware_join(grams, anchored, _NGRAM_KEYS), col("search_id").isNotNull()
    )
    compared = skew_aware_join(candidates, searchable, ["operator_id"]).withColumn(
        "text", expr("texts[column_name]")
    )
    is_first_place = instr("text", col("gram")) == col("start")
    return filter_without_pushdown(
        compared, is_first_place & matches("text", "matcher")
    ).select("search_id", *_SEARCHABLE_COLUMNS, "amount")


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """One row per `start` in the `text` at which a `gram` of the row's `length` begins."""
    length, size = col("length"), F.length("text")
    starts = when(
        length <= size,
        sequence(lit(1), when(length > 0, size - length + 1).otherwise(1)),
    )
    return texts.withColumn("start", explode(starts)).withColumn(
        "gram", substring("text", "start", length)
    )
