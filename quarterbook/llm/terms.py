"""Term extraction for lexicons and linear classifiers. A term is a lowercase word or a prefix, written `stem*`."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log, xxhash64

from quarterbook.llm.texts import (
    ALPHANUMERIC,
    chunk_batches,
    segment_ids,
    split_words,
    to_offsets,
)

STEM_LENGTHS = (3, 4, 5, 7)

# Limits memory use per page of terms. Does not affect results.
PAGE_CELLS = 500_000

# Labels are summed as integer thousandths, so the sums do not depend on task completion order.
_LABEL_SCALE = 1000
_MIN_PRECISION = 0.6
_MAX_MENTIONS = 4


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix, sorted by text: term `terms[i]` occurs `counts[i]` times in text `texts[i]`."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    word_counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by text, given one value per nonzero cell of the matrix."""
        return np.bincount(self.texts, values, len(self.word_counts))


def count_terms(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> tuple[TermCounts, pa.Array]:
    """Count the `vocabulary` terms (default: all terms) in valid UTF-8 texts. Return the counts and the vocabulary."""
    tokens = split_words(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "), ALPHANUMERIC
    )
    words = pc.utf8_lower(tokens.vocabulary.cast(pa.string()))
    stems = (
        pc.if_else(
            pc.less(pc.utf8_length(words), length),
            None,
            pc.utf8_replace_slice(words, length, 1 << 31, "*"),
        )
        for length in STEM_LENGTHS
    )
    forms = pa.concat_arrays([words, *stems])
    known_terms = (
        forms.drop_null().unique()
        if vocabulary is None
        else pa.array(vocabulary, pa.string())
    )
    form_term_ids = (
        pc.index_in(forms, known_terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )

    in_vocabulary = (form_term_ids >= 0).any(axis=0)[tokens.ids]
    term_ids = form_term_ids[:, tokens.ids[in_vocabulary]]
    cells, counts = np.unique(
        (segment_ids(tokens.counts)[in_vocabulary] << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return (
        TermCounts(cells >> 32, cells & 0xFFFFFFFF, counts, tokens.counts),
        known_terms,
    )


def terms_overlap(left: str, right: str) -> bool:
    """Return whether two distinct terms can match the same word."""
    return any(
        stem.endswith("*") and term.startswith(stem[:-1])
        for stem, term in ((left, right), (right, left))
    )


def find_predictive_terms(examples: DataFrame) -> Iterator[list[str]]:
    """Yield all terms in `text` that predict a high `label` (0 to 1), in descending order of evidence.

    Terms are paginated so that `collect_term_matrix` returns about `PAGE_CELLS` cells per page.

    A term's evidence is the log-likelihood ratio of its label rate against the base rate. It must exceed what the
    best term would reach by chance in a sample of this size. The label rate weights each text by its mentions of
    the term, capped at four.
    """

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            term_counts, vocabulary = count_terms(chunk["text"])
            mentions = np.minimum(term_counts.counts, _MAX_MENTIONS)
            weights = (
                None,
                mentions,
                mentions * chunk["label"].to_numpy()[term_counts.texts],
            )
            sums = (
                np.bincount(term_counts.terms, weight).astype(np.int64)
                for weight in weights
            )
            yield pa.record_batch(
                [vocabulary, *sums], ["term", "texts", "mentions", "labels"]
            )

    scaled = examples.select(
        "text", F.round(col("label") * _LABEL_SCALE).cast("long").alias("label")
    )
    num_examples, label_sum = scaled.agg(count("*"), F.sum("label")).first()
    if not label_sum or label_sum == num_examples * _LABEL_SCALE:
        return
    base_rate = label_sum / num_examples / _LABEL_SCALE
    by_term = scaled.mapInArrow(
        compute_term_stats, "term string, texts bigint, mentions bigint, labels bigint"
    ).groupBy("term")
    rate = (F.sum("labels") / _LABEL_SCALE + base_rate / 2) / (
        F.sum("mentions") + 1 / 2
    )
    evidence = F.sum("texts") * (
        rate * log(rate / base_rate) + (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    terms = by_term.agg(
        rate.alias("rate"), evidence.alias("evidence"), F.sum("texts").alias("texts")
    )
    predictive = terms.where(
        (col("rate") > max(base_rate, _MIN_PRECISION))
        & (col("evidence") > np.log(num_examples + 100))
    )
    specificity_order = col("term").endswith("*"), desc(F.length("term")), "term"
    page, num_cells = [], 0
    for row in predictive.orderBy(
        desc("evidence"), *specificity_order
    ).toLocalIterator():
        page.append(row["term"])
        num_cells += row["texts"]
        if num_cells >= PAGE_CELLS:
            yield page
            page, num_cells = [], 0
    if page:
        yield page


def collect_term_matrix(
    examples: DataFrame, vocabulary: Sequence[str]
) -> tuple[TermCounts, np.ndarray]:
    """Collect the document-term matrix and the labels, sorted by text hash and then by label.

    The sample and the vocabulary must be small enough for the result to fit on the driver.
    """

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            term_counts, _ = count_terms(chunk["text"], vocabulary)
            offsets = to_offsets(np.bincount(term_counts.texts, minlength=len(chunk)))
            cells = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_counts.terms, term_counts.counts)
            )
            columns = [chunk["draw"], chunk["label"], term_counts.word_counts, *cells]
            yield pa.record_batch(
                columns, ["draw", "label", "words", "terms", "counts"]
            )

    hashed = examples.select(
        "text", xxhash64("text").alias("draw"), col("label").cast("double")
    )
    schema = "draw bigint, label double, words bigint, terms array<bigint>, counts array<bigint>"
    table = (
        hashed.mapInArrow(count_batch_terms, schema)
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    text_ids = segment_ids(pc.list_value_length(table["terms"]).to_numpy())
    term_ids, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    return (
        TermCounts(text_ids, term_ids, counts, table["words"].to_numpy()),
        table["label"].to_numpy(),
    )
