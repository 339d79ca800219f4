"""Toxicity classification with weak supervision.

Lexicon and regex voters (labelling functions) vote on every document. A generative label model estimates the
voters' accuracies and correlations from those votes, and its posteriors serve as soft labels for training a linear
classifier. Optional hand labels are used to mine additional lexicons, in any language, and to anchor the label model.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    count_if,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from quarterbook.core.keyed import keep_first, skew_aware_join
from quarterbook.core.storage import materialize, materialized, workspace
from quarterbook.llm.jaccard_join import find_near_duplicate_groups
from quarterbook.llm.label_model import LabelModel, fit_label_model
from quarterbook.llm.term_classifier import TermClassifier
from quarterbook.llm.terms import (
    STEM_LENGTHS,
    find_predictive_terms,
    collect_term_matrix,
    terms_overlap,
)
from quarterbook.llm.texts import portions, to_offsets, limit_arrow_batch_size
from quarterbook.llm.toxicity_voters import (
    VOTERS,
    Voter,
    apply_voters,
    build_mined_voters,
)

THRESHOLD = 0.5

# Limits the number of distinct vote patterns, which are collected to the driver.
MAX_VOTERS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. The voters and label model used to train it are kept for inspection only."""

    classifier: TermClassifier
    voters: Sequence[Voter]
    label_model: LabelModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    sample_size: int = 50_000,
    vocabulary_size: int = 2000,
) -> ToxicityModel:
    """Train on the texts in `docs` and optional hand `labels` (`doc_id`, `toxic` 0 or 1) for a subset of them.

    The label model is fitted on the votes for all documents. Lexicons are mined from at most `sample_size`
    hand-labelled documents, and the classifier is fitted on at most `sample_size` distinct soft-labelled texts, both
    sampled by hash. Its vocabulary is the voters' terms, including all mined terms, plus up to `vocabulary_size` more.

    Duplicates add no evidence. In the hand labels and in the classifier's sample, a group of exact or near
    duplicates counts once, or once per class if it contains both toxic and clean texts.

    `doc_id` is only used to join hand labels; if different texts share an id, the first in sort order gets the
    label. Null labels are ignored, and conflicting labels resolve to 1.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(
        "doc_id",
        make_valid_utf8("text").alias("text"),
        xxhash64("text").alias("text_hash"),
    )
    hand_labels = (
        docs.select("doc_id", lit(0).alias("toxic")).limit(0)
        if labels is None
        else labels
    )
    hand_labels = (
        hand_labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    pool = _build_training_pool(docs, hand_labels, sample_size)
    hand_labels = _deduplicate_labels(pool.where("label IS NOT NULL"), "doc_id")
    with materialized(
        _sample_labelled_texts(docs, hand_labels, "doc_id", sample_size)
    ) as examples:
        voters = (
            *voters,
            *build_mined_voters(_mine_lexicon(examples, _get_voter_terms(voters))),
        )
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"There may be {MAX_VOTERS} voters, the mined ones included, not {len(voters)}."
        )

    with materialized(
        docs.select("doc_id", "text_hash", _vote_bitmask(voters).alias("votes"))
    ) as doc_votes:
        pattern_counts = (
            doc_votes.join(hand_labels, ["doc_id", "text_hash"], "left")
            .groupBy("votes")
            .agg(
                count_if(col("label").isNull()),
                *(
                    count_distinct(when(col("label") == label, col("doc_id")))
                    for label in (0, 1)
                ),
            )
        )
        bitmasks, unlabelled, *labelled = (
            np.array(sorted(pattern_counts.collect()), np.int64).reshape(-1, 4).T
        )
        votes = bitmasks[:, None] >> np.arange(len(voters)) & 1 == 1
        priors = np.array([voter.prior for voter in voters]).T
        label_model = fit_label_model(votes, unlabelled, np.array(labelled), priors)
        posterior_table = pa.table(
            {"votes": bitmasks, "label": label_model.posterior(votes)}
        )
        posteriors = docs.sparkSession.createDataFrame(posterior_table)
        by_text = doc_votes.join(broadcast(posteriors), "votes").groupBy("text_hash")
        sampled = pool.where("label IS NULL").select("text_hash", "component_id")
        soft_labels = _deduplicate_labels(
            by_text.agg(F.max("label").alias("label")).join(sampled, "text_hash"),
            "text_hash",
        )

        with materialized(
            _sample_labelled_texts(docs, soft_labels, "text_hash", sample_size)
        ) as examples:
            extra_terms = islice(
                chain.from_iterable(find_predictive_terms(examples)), vocabulary_size
            )
            terms = sorted(_get_voter_terms(voters).union(extra_terms))
            return ToxicityModel(
                TermClassifier.fit(terms, *collect_term_matrix(examples, terms)),
                voters,
                label_model,
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each row's full `text`, and `predicted`, which is 1 if the score is at least 0.5.

    Null texts and texts with no words score 0. Identical texts get identical scores. Requires no shuffle.
    """
    scored = docs.withColumn("score", _score(model.classifier))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.where(_score(model.classifier) < THRESHOLD)


def _score(classifier: TermClassifier) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [classifier.scores(texts[chunk]) for chunk in portions(texts)]
            )
        )

    return score(make_valid_utf8("text"))


def _vote_bitmask(voters: Sequence[Voter]) -> Column:
    """Return a bitmask with one bit set for each voter that fires on `text`."""

    @arrow_udf("long")
    def vote(texts: pa.Array) -> pa.Array:
        votes = np.concatenate(
            [apply_voters(texts[chunk], voters) for chunk in portions(texts)]
        )
        return pa.array(votes @ (1 << np.arange(len(voters))))

    return vote("text")


def _build_training_pool(
    docs: DataFrame, hand_labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the keys of all hand-labelled documents, plus those of `sample_size` distinct texts with a null `label`.

    Exact and near duplicates share a `component_id`. Grouping uses `text_hash`, as ids may be duplicated or null.
    """
    with workspace(docs.sparkSession) as materialize_temp:
        keys = materialize_temp(docs.select("doc_id", "text_hash"))
        sampled = materialize_temp(
            _sample_by_hash(
                keys.select("text_hash").distinct(), "text_hash", sample_size
            )
        )
        pool_hashes = materialize_temp(
            keys.join(hand_labels, "doc_id", "left_semi").select("text_hash")
        ).union(sampled)
        # The join may shuffle every text. Joining one half at a time halves the disk space needed for the shuffle.
        halves = (docs.where(pmod("text_hash", 2) == parity) for parity in range(2))
        even, odd = (
            materialize_temp(half.join(pool_hashes, "text_hash", "left_semi"))
            for half in halves
        )
        texts = even.union(odd)
        labelled = materialize_temp(
            keep_first(texts.join(hand_labels, "doc_id"), ["doc_id"], "text").drop(
                "text"
            )
        )
        pool = labelled.unionByName(sampled, allowMissingColumns=True)
        duplicate_groups = find_near_duplicate_groups(
            texts.selectExpr("text_hash AS doc_id", "text")
        )
        duplicate_groups = duplicate_groups.selectExpr(
            "doc_id AS text_hash", "component_id"
        )
        return materialize(skew_aware_join(pool, duplicate_groups, ["text_hash"]))


def _deduplicate_labels(labels: DataFrame, key: str) -> DataFrame:
    """Keep the first toxic row and the first clean row per `component_id`, ordered by `key`."""
    classified = labels.withColumn("is_toxic", col("label") >= THRESHOLD)
    return keep_first(classified, ["component_id", "is_toxic"], key).drop(
        "component_id", "is_toxic"
    )


def _sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    return df.orderBy(xxhash64(key), key).limit(sample_size)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, key: str, sample_size: int
) -> DataFrame:
    """Sample `labels` (unique by `key`) and join one `text` to each row. Only keys and labels are broadcast."""
    sampled = _sample_by_hash(labels.select(key, "label"), key, sample_size)
    return keep_first(docs.join(broadcast(sampled), key), [key], "text").select(
        "text", "label"
    )


def _get_voter_terms(voters: Sequence[Voter]) -> set[str]:
    return {term for voter in voters for term in voter.terms}


def _mine_lexicon(examples: DataFrame, seed_terms: set[str]) -> list[str]:
    """Greedily select predictive terms that are in `seed_terms` or are needed to cover at least two toxic examples.

    An example is covered once higher-ranked terms match two of its words. This excludes benign words from a
    passage shared by many toxic texts, and bounds the number of needed terms by the number of toxic examples.
    """
    lexicon = []
    terms_by_prefix = defaultdict(list)
    coverage = np.zeros(examples.count(), int)
    for candidates in find_predictive_terms(examples):
        term_counts, labels = collect_term_matrix(examples, candidates)
        boundaries = to_offsets(
            np.bincount(term_counts.terms, minlength=len(candidates))
        )[1:]
        for term, cells in zip(
            candidates, np.split(term_counts.terms.argsort(), boundaries)
        ):
            cells = cells[coverage[term_counts.texts[cells]] < 2]
            text_ids = term_counts.texts[cells]
            counts = term_counts.counts[cells]
            is_needed = (
                labels[text_ids].sum() >= 2
                and np.average(labels[text_ids], weights=counts) >= 0.5
            )
            if not (is_needed or term in seed_terms):
                continue
            same_prefix_terms = terms_by_prefix[term[: min(STEM_LENGTHS)]]
            if not any(terms_overlap(term, other) for other in same_prefix_terms):
                lexicon.append(term)
                same_prefix_terms.append(term)
                coverage[text_ids] += counts
    return lexicon
