"""Detect credentials with fixed regex rules and by scoring other tokens against formats inferred from examples.

The texts are never shuffled. They are scanned to extract rule matches, to fit a background model of ordinary words,
and to find tokens that resemble known credentials.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    inline_outer,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    substring,
    xxhash64,
)

from quarterbook.core.storage import materialize, materialized
from quarterbook.llm.automata import (
    END,
    SYMBOLS,
    Automaton,
    infer_automaton,
    build_markov_chain,
)
from quarterbook.llm.sampling import sample_per_group
from quarterbook.llm.texts import chunk_batches, concat_ranges, utf8_bytes

# Each rule's pattern and minimum `value` length. Findings at the same position are listed in this order.
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
INFERRED = "inferred"

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Tokens at least this long are not ordinary words, and are candidates even if all known credentials are longer.
_LONG_TOKEN = 16

Verdict = tuple[str | None, float | None]


@dataclass(frozen=True)
class _CredentialShape:
    """Length and character constraints on candidates, derived from the known credentials.

    `marks` are the non-token characters in those credentials, such as '.'. `opening` and `closing` are the marks
    seen as the first and last character of a credential.
    """

    least_length: int
    most_marks: int
    marks: str
    opening: str
    closing: str

    @property
    def character(self) -> str:
        return f"[{re.escape(self.marks)}{_TOKEN_CHARACTER[1:]}"

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the span of each run of tokens and marks, plus its subspans, since a mark may just be punctuation."""
        iter_parts = re.compile(f"{_TOKEN_CHARACTER}+|(?P<mark>.)").finditer
        for run in re.finditer(f"{self.character}{{{self.least_length},}}", text):
            parts = list(iter_parts(text, *run.span()))
            starts = [
                part.start() for part in parts if (part["mark"] or "") in self.opening
            ]
            ends = [
                part.end() for part in parts if (part["mark"] or "") in self.closing
            ]
            for start in starts:
                end_index = bisect_right(ends, start)
                candidate_ends = {
                    *ends[end_index : end_index + 2 * self.most_marks + 1],
                    *(ends[-1:] if start == starts[0] else ()),
                }
                yield from (
                    (start, end)
                    for end in candidate_ends
                    if end - start >= self.least_length
                )


def scan_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    threshold: float = 10.0,
    examples_per_format: int = 1000,
) -> DataFrame:
    """Return each row's `doc_id` and `findings` (`kind`, `start`, `end`, `format`, `score`), ordered by position.

    Every leftmost, non-overlapping match of each of the `RULES` is a finding; `start` and `end` (exclusive) are code
    point offsets. Any other candidate is reported as 'inferred' if its `score` reaches the threshold and it overlaps
    no rule match or higher-scoring finding. The score is the log-likelihood ratio of the best `format` against the
    corpus background model or random noise, whichever fits better.

    Known credentials are the rule matches and the labelled `credentials` (`format`, `value`) in printable ASCII.
    Candidates may contain any of their characters, and their minimum length is that of the shortest, capped at 16.
    Each format is inferred from at most `examples_per_format` credentials of any length. Ties between formats go to
    the last by name. Null texts have no findings, and duplicate rows each get a result. No secrets remain in storage.
    """
    with materialized(_extract_matched_values(docs)) as known_credentials:
        if credentials is not None:
            known_credentials = known_credentials.union(
                credentials.select("format", "value")
            )
        formats = infer_formats(known_credentials, examples_per_format)
        shape = _infer_credential_shape(known_credentials)
    background = _fit_background_model(docs, shape, formats, threshold)

    @arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, format: string, score: double>>"
    )
    def scan_texts(texts: pa.Array) -> pa.Array:
        span_fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        finding_type = pa.struct(
            span_fields | {"format": pa.string(), "score": pa.float64()}
        )
        scorer = _build_cached_scorer(formats, background)
        return pa.array(
            [
                _find_secrets(text.as_py() or "", shape, scorer, threshold)
                for text in texts
            ],
            pa.list_(finding_type),
        )

    return materialize(
        docs.select("doc_id", scan_texts(make_valid_utf8("text")).alias("findings"))
    )


def infer_formats(
    credentials: DataFrame, examples_per_format: int
) -> dict[str, Automaton]:
    """Infer an automaton for each `format` from a hash-based sample of its distinct `value`s."""
    examples = _filter_valid_credentials(credentials).select(
        "format", "value", xxhash64("value").alias("draw")
    )
    sample = sorted(sample_per_group(examples, "format", examples_per_format).collect())
    by_format = groupby(sample, key=lambda row: row["format"])
    return {
        format_name: infer_automaton(row["value"].encode() for row in rows)
        for format_name, rows in by_format
    }


def _filter_valid_credentials(credentials: DataFrame) -> DataFrame:
    return credentials.where(
        col("format").isNotNull() & col("value").rlike(r"\A[ -~]+\z")
    )


def _infer_credential_shape(credentials: DataFrame) -> _CredentialShape:
    """Infer the shape from all valid credentials, not just the sample used to infer the formats."""
    parts = col("value"), substring("value", 1, 1), substring("value", -1, 1)
    marks = [regexp_replace(part, _TOKEN_CHARACTER, "") for part in parts]
    mark_sets = (
        collect_set(array_sort(array_distinct(split(chars, "")))) for chars in marks
    )
    stats = _filter_valid_credentials(credentials).agg(
        least(F.min(length("value")), lit(_LONG_TOKEN)),
        coalesce(F.max(length(marks[0])), lit(0)),
        *(array_join(array_distinct(flatten(mark_set)), "") for mark_set in mark_sets),
    )
    return _CredentialShape(*stats.first())


def _extract_matched_values(docs: DataFrame) -> DataFrame:
    @arrow_udf("array<struct<format: string, value: string>>")
    def extract_matches(texts: pa.Array) -> pa.Array:
        matches = [
            [
                (kind, match["value"])
                for kind, match in _iter_rule_matches(text.as_py() or "")
            ]
            for text in texts
        ]
        return pa.array(
            matches, pa.list_(pa.struct({"format": pa.string(), "value": pa.string()}))
        )

    return docs.select(inline_outer(extract_matches(make_valid_utf8("text"))))


def _iter_rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in RULES.items():
        yield from (
            (kind, match)
            for match in re.finditer(pattern, text)
            if len(match["value"]) >= min_length
        )


def _find_secrets(
    text: str,
    shape: _CredentialShape,
    scorer: Callable[[str], Verdict],
    threshold: float,
) -> list[tuple]:
    """Collect all rule matches, then add likely candidates by descending score, skipping any that overlap a finding."""
    findings, covered = [], bytearray(len(text))
    for kind, match in _iter_rule_matches(text):
        findings.append((kind, *match.span(), *scorer(match["value"])))
        covered[match.start() : match.end()] = b"\1" * len(match[0])
    for start, end, format_name, score in _find_likely_candidates(
        text, shape, scorer, threshold
    ):
        if covered.find(1, start, end) < 0:
            findings.append((INFERRED, start, end, format_name, score))
            covered[start:end] = b"\1" * (end - start)
    return sorted(findings, key=lambda finding: finding[1])


def _find_likely_candidates(
    text: str,
    shape: _CredentialShape,
    scorer: Callable[[str], Verdict],
    threshold: float,
) -> list[tuple]:
    """Return (start, end, format, score) for each candidate that reaches the threshold, highest score first."""
    scored = (
        (start, end, *scorer(text[start:end])) for start, end in shape.candidates(text)
    )
    likely = (span for span in scored if span[3] is not None and span[3] >= threshold)
    return sorted(likely, key=lambda span: (-span[3], span[:2]))


def _build_cached_scorer(
    formats: dict[str, Automaton], background: Automaton
) -> Callable[[str], Verdict]:
    return lru_cache(1 << 14)(
        lambda value: _score_candidate(value.encode(), formats, background)
    )


def _score_candidate(
    candidate: bytes, formats: dict[str, Automaton], background: Automaton
) -> Verdict:
    if not formats:
        return None, None
    log_likelihood, format_name = max(
        (automaton.log_likelihood(candidate), format_name)
        for format_name, automaton in formats.items()
    )
    return format_name, log_likelihood - max(
        background.log_likelihood(candidate), -(len(candidate) + 1) * math.log(SYMBOLS)
    )


def _fit_background_model(
    docs: DataFrame,
    shape: _CredentialShape,
    formats: dict[str, Automaton],
    threshold: float,
) -> Automaton:
    """Fit a character bigram model of ordinary words and the marks around them.

    Long tokens and candidates that reach the threshold against random noise are excluded, so a secret is not
    mistaken for an ordinary word just because it occurs in the corpus.
    """
    symbol_table, token_symbol_table = (
        bytes(byte if re.match(char_class, chr(byte)) else END for byte in range(256))
        for char_class in (shape.character, _TOKEN_CHARACTER)
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**2, np.int64)
        noise_scorer = _build_cached_scorer(
            formats, build_markov_chain(np.zeros((SYMBOLS, SYMBOLS)))
        )
        for chunk in chunk_batches(batches):
            data, offsets = utf8_bytes(chunk["text"])
            joined = bytearray(np.insert(data, offsets, END))
            symbols = np.frombuffer(joined.translate(symbol_table), np.uint8)
            boundaries = np.flatnonzero(
                np.frombuffer(joined.translate(token_symbol_table), np.uint8) == END
            )
            is_long = np.diff(boundaries) > _LONG_TOKEN
            symbols[
                concat_ranges(boundaries[:-1][is_long], np.diff(boundaries)[is_long])
            ] = END
            for start, end, *_ in _find_likely_candidates(
                joined.decode("latin-1"), shape, noise_scorer, threshold
            ):
                symbols[start:end] = END
            counts += np.bincount(
                symbols[:-1] * np.uint16(SYMBOLS) + symbols[1:], minlength=len(counts)
            )
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    bigram_counts = docs.select("text").mapInArrow(
        count_bigrams, "pair bigint, count bigint"
    )
    counts = np.zeros((SYMBOLS, SYMBOLS))
    for bigram, count in bigram_counts.groupBy("pair").sum("count").collect():
        counts.flat[bigram] = count
    # Override the start and end counts so the model does not penalise candidates for being longer than ordinary
    # words or starting with different characters.
    counts[END] = counts[:, END] = 0
    counts[:, END] = counts.sum(axis=1) / _LONG_TOKEN
    return build_markov_chain(counts)
