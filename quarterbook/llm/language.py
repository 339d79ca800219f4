"""Language identification with a recurrent network whose per-byte predictions are pooled per document.

Texts are processed in consecutive windows without truncation. Inference needs no shuffle and uses bounded memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from quarterbook.llm.byte_gru import PADDING, ByteGru
from quarterbook.llm.sampling import sample_per_group
from quarterbook.llm.texts import (
    segment_ids,
    portions,
    concat_ranges,
    limit_arrow_batch_size,
    utf8_bytes,
)

UNDETERMINED = "und"
WINDOW_BYTES = 64

_EXCERPT_BYTES = 8 * WINDOW_BYTES
_WINDOWS_PER_STEP = 64
_WINDOWS_IN_CACHE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level network and the language code for each of its output labels."""

    languages: tuple[str, ...]
    network: ByteGru

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled byte probabilities, indexed by (text, language). Empty texts get zeros."""
        data, offsets = utf8_bytes(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, windows in _iter_consecutive_windows(data, offsets):
            np.add.at(
                sums, text_indices, self.network.probabilities(windows).sum(axis=1).T
            )
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def runs(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into maximal runs of bytes with the same predicted language."""
        data, offsets = utf8_bytes(texts)
        batch_labels = [
            self.network.probabilities(windows).argmax(axis=0).T[windows.T != PADDING]
            for _, windows in _iter_consecutive_windows(data, offsets)
        ]
        labels = np.concatenate([np.empty(0, int), *batch_labels])
        bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        run_offsets = np.searchsorted(bounds, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(run_offsets))
        fields = [
            pa.array(self.languages).take(labels[bounds[:-1]]),
            bounds[:-1] - text_starts,
            bounds[1:] - text_starts,
        ]
        return pa.ListArray.from_arrays(
            run_offsets, pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
        )


def train_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 1000,
    units: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on excerpts from up to `texts_per_language` hash-sampled texts per `lang`.

    Rows with a null `lang` or no letters are ignored; if no rows remain, the only language is 'und'. The model is
    independent of row order and partitioning.
    """
    text_hash = xxhash64("text", lit(seed))
    start = (
        pmod(
            text_hash, greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1))
        ).cast("int")
        + 1
    )
    excerpts = labelled_docs.where(col("lang").isNotNull() & _has_letter()).select(
        "lang",
        text_hash.alias("draw"),
        substring(col("text").cast("binary"), start, _EXCERPT_BYTES).alias("excerpt"),
    )
    sample = sample_per_group(excerpts, "lang", texts_per_language).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])

    languages, lang_offsets, lang_counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(max(len(languages), 1), units, rng)
    if len(languages) > 1:
        batches = _iter_training_batches(
            sample["excerpt"].combine_chunks(), lang_offsets, lang_counts, rng
        )
        network.train(batches, np.linspace(0.03, 0.002, steps).tolist())
    return LanguageModel(tuple(languages) or (UNDETERMINED,), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score`, the mean probability over all bytes of `text`.

    Texts that are null or have no letters get 'und' with score 0. Ties are broken alphabetically.
    """

    @arrow_udf("struct<lang: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        mean_probs = np.concatenate(
            [model.pooled(texts[chunk]) for chunk in portions(texts)]
        )
        fields = [
            pa.array(model.languages).take(mean_probs.argmax(axis=1)),
            mean_probs.max(axis=1).round(5),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    limit_arrow_batch_size(docs.sparkSession)
    prediction = predict_language(when(_has_letter(), col("text")))
    is_identified = (prediction["score"] > 0) & (prediction["lang"] != UNDETERMINED)
    return docs.withColumns(
        {
            "lang_pred": when(is_identified, prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": when(is_identified, prediction["score"]).otherwise(0.0),
        }
    )


def label_language_runs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `runs`, the single-language spans (`lang`, `start`, `end`) in UTF-8 byte offsets; empty for null text."""

    @arrow_udf("array<struct<lang: string, start: bigint, end: bigint>>")
    def predict_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([model.runs(texts[chunk]) for chunk in portions(texts)])

    return docs.withColumn("runs", predict_runs("text"))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return byte windows indexed by (position, window), beginning at `starts` and padded from `ends` onward."""
    byte_indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        byte_indices < ends, data.take(byte_indices, mode="clip"), np.intp(PADDING)
    )


def _iter_consecutive_windows(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, windows) batches that cover every byte exactly once."""
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = segment_ids(window_counts)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    for batch_start in range(0, len(text_indices), _WINDOWS_IN_CACHE):
        batch = slice(batch_start, batch_start + _WINDOWS_IN_CACHE)
        yield text_indices[batch], _build_padded_windows(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )


def _iter_training_batches(
    excerpts: pa.Array,
    lang_offsets: np.ndarray,
    lang_counts: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random (windows, labels) batches indefinitely, sampling languages uniformly.

    `lang_offsets` and `lang_counts` give each language's range in `excerpts`. About one window in four has its suffix
    replaced with another window's bytes and labels, so the network learns to detect language boundaries.
    """
    data, offsets = utf8_bytes(excerpts)
    while True:
        labels = rng.integers(len(lang_counts), size=_WINDOWS_PER_STEP)
        excerpt_indices = lang_offsets[labels] + rng.integers(lang_counts[labels])
        starts = offsets[excerpt_indices]
        ends = offsets[excerpt_indices + 1]
        windows = _build_padded_windows(
            data,
            rng.integers(starts, np.maximum(ends - WINDOW_BYTES // 4, starts + 1)),
            ends,
        )
        splice_points = rng.integers(1, 4 * WINDOW_BYTES, _WINDOWS_PER_STEP)
        splice_mask = np.arange(WINDOW_BYTES)[:, None] >= splice_points
        yield np.where(splice_mask, np.roll(windows, 1, axis=1), windows), np.where(
            splice_mask, np.roll(labels, 1), labels
        )
