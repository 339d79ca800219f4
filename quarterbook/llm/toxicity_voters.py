"""Cheap, noisy labelling functions (voters) for toxicity. The label model estimates the accuracy of each."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.terms import count_terms

# Rough prior firing rates on (clean, toxic) texts. Only used to initialise the label model.
STRONG = (0.001, 0.2)
WEAK = (0.03, 0.05)
CONTRARY = (0.1, 0.05)


@dataclass(frozen=True)
class Voter:
    """A labelling function based on a regex or a lexicon.

    Fires if the RE2 `pattern` matches, or if `terms` occur at least `least` times and make up at least a `density`
    fraction of the words.
    """

    name: str
    prior: tuple[float, float]
    terms: Sequence[str] = ()
    pattern: str | None = None
    least: int = 1
    density: float = 0.0


# Seed lexicons of common abusive and polite English words.
_INSULTS = "asshole bastard clown cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag".split()
_CONTEMPT = "brainless disgusting dumb garbage idiotic pathetic repulsive stupid trash vile worthless".split()
_PROFANITY = (
    "bitch bullshit crap damn fuck* goddamn pissed shit shithead shitty".split()
)
_COURTESY = (
    "appreciate grateful kindly please regards sorry thank thanks welcome".split()
)
_ANY_ABUSE = "|".join(_INSULTS + _CONTEMPT)

VOTERS = (
    Voter("insults", STRONG, _INSULTS),
    Voter("contempt", STRONG, _CONTEMPT),
    Voter("profanity", STRONG, _PROFANITY),
    Voter("courtesy", CONTRARY, _COURTESY),
    Voter(
        "personal_attack",
        STRONG,
        pattern=rf"(?i)\byou(?: are|'re)?(?: \w+)? (?:{_ANY_ABUSE})\b",
    ),
    Voter(
        "threat",
        STRONG,
        pattern=r"(?i)\b(?:(?:kill|hurt|destroy) (?:you|yourself)|(?:go|should) die)\b",
    ),
    Voter(
        "dismissal",
        STRONG,
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    ),
    Voter("masked_word", WEAK, pattern=r"\b[A-Za-z]{1,3}[*#@$]{1,4}[A-Za-z]{1,4}\b"),
    Voter("shouting", WEAK, pattern=r"(?:[A-Z]{3,}[ ,!]+){4}"),
    Voter("exclaiming", WEAK, pattern=r"[!?]{3}"),
)


def build_mined_voters(terms: Sequence[str]) -> tuple[Voter, ...]:
    """Build voters from mined terms ranked by descending evidence: three rank tiers, plus two voters over all terms."""
    tiers = {"best": terms[:16], "good": terms[16:64], "other": terms[64:]}
    voters = [Voter(f"mined_{name}", STRONG, tier) for name, tier in tiers.items()]
    voters += [
        Voter("mined_repeated", STRONG, terms, least=2),
        Voter("mined_dense", STRONG, terms, density=0.008),
    ]
    return tuple(voter for voter in voters if voter.terms)


def apply_voters(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    """Return a boolean (text, voter) matrix of which voters fire. No voter fires on a null text."""
    term_counts, vocabulary = count_terms(
        texts, sorted({term for voter in voters for term in voter.terms})
    )
    votes = np.zeros((len(texts), len(voters)), bool)
    for index, voter in enumerate(voters):
        in_lexicon = pc.is_in(vocabulary, pa.array(voter.terms, pa.string())).to_numpy(
            zero_copy_only=False
        )
        match_counts = term_counts.per_text(
            term_counts.counts * in_lexicon[term_counts.terms]
        )
        votes[:, index] = match_counts >= np.maximum(
            voter.least, voter.density * term_counts.word_counts
        )
        if voter.pattern:
            matched = pc.match_substring_regex(texts, voter.pattern).fill_null(False)
            votes[:, index] |= matched.to_numpy(zero_copy_only=False)
    return votes
