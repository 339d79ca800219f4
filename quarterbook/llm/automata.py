"""Probabilistic automata over ASCII strings, inferred from examples by state merging (Carrasco and Oncina, 1994).

Each state holds a distribution over the next character or end of string. Transitions are keyed by character class,
so a few hundred examples generalize to "twenty uppercase letters or digits" while the per-character probabilities
still capture a literal prefix.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

END = 0
SYMBOLS = 128

_GROUPS = [
    group.encode()
    for group in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
]
_CLASS_OF = [
    next((group[0] for group in _GROUPS if symbol in group), symbol)
    for symbol in range(SYMBOLS)
]

# Smoothing: the pseudocount of each state's prior, and the share of it reserved for classes unseen in that state.
_PRIOR_WEIGHT, _UNSEEN_SHARE = 4, 0.01


@dataclass(frozen=True)
class Automaton:
    """Log-probability and transition tables, indexed by state and symbol. State 0 is the initial state."""

    log_probabilities: list[list[float]]
    successors: list[list[int]]

    def log_likelihood(self, word: bytes) -> float:
        total, state = 0.0, 0
        for symbol in word:
            total += self.log_probabilities[state][symbol]
            state = self.successors[state][symbol]
        return total + self.log_probabilities[state][END]


class _State:
    """A prefix tree node. Children are expanded lazily, so long strings use little memory."""

    def __init__(self, suffixes: list[memoryview]):
        self.counts = Counter(suffix[0] if suffix else END for suffix in suffixes)
        self._rests = suffixes

    @cached_property
    def children(self) -> dict[int, "_State"]:
        suffixes_by_class = defaultdict(list)
        for suffix in filter(None, self._rests):
            suffixes_by_class[_CLASS_OF[suffix[0]]].append(suffix[1:])
        del self._rests
        return {
            char_class: _State(suffixes)
            for char_class, suffixes in suffixes_by_class.items()
        }


def infer_automaton(examples: Iterable[bytes], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge states that are indistinguishable under a Hoeffding test.

    Uses red-blue state merging: the most frequent frontier (blue) state is merged into the closest compatible
    finalized (red) state, or promoted to red if none is compatible.
    """
    red_states = [_State([memoryview(example) for example in examples])]
    margin = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, char_class)
        for state in red_states
        for char_class, child in state.children.items()
        if child not in red_states
    ]:
        parent, char_class = max(
            frontier, key=lambda edge: edge[0].children[edge[1]].counts.total()
        )
        candidate = parent.children[char_class]
        if compatible := [
            state for state in red_states if _are_compatible(state, candidate, margin)
        ]:
            parent.children[char_class] = min(
                compatible,
                key=lambda state: sum(
                    _frequency_differences(state.counts, candidate.counts)
                ),
            )
            _merge_subtree(parent.children[char_class], candidate)
        else:
            red_states.append(candidate)
    return _build_smoothed_automaton(red_states)


def build_markov_chain(pair_counts: np.ndarray) -> Automaton:
    """Build a first-order Markov chain from (symbol, next symbol) counts. `END` is also the initial state."""
    counts = pair_counts + 1 / _PRIOR_WEIGHT
    probabilities = (1 - _UNSEEN_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _UNSEEN_SHARE / SYMBOLS
    return Automaton(np.log(probabilities).tolist(), [list(range(SYMBOLS))] * SYMBOLS)


def _are_compatible(state: _State, candidate: _State, margin: float) -> bool:
    """Apply the Hoeffding test to the character and class frequencies of both states and corresponding descendants."""
    pairs = [(state, candidate)]
    while pairs:
        left, right = pairs.pop()
        bound = margin * (left.counts.total() ** -0.5 + right.counts.total() ** -0.5)
        if bound >= 1:
            continue
        if (
            max(
                *_frequency_differences(left.counts, right.counts),
                *_frequency_differences(
                    _count_by_class(left.counts), _count_by_class(right.counts)
                ),
            )
            > bound
        ):
            return False
        pairs += [
            (left.children[char_class], child)
            for char_class, child in right.children.items()
            if char_class in left.children
        ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    """Merge `subtree` into `state` in place, summing counts along shared paths and attaching new branches."""
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for char_class, child in source.children.items():
            if target.children.setdefault(char_class, child) is not child:
                pairs.append((target.children[char_class], child))
        source.children.clear()


def _build_smoothed_automaton(states: list[_State]) -> Automaton:
    """Build an automaton with smoothing for unseen characters. Unseen classes lead to a uniform sink state."""
    class_sizes = Counter(_CLASS_OF)
    sink_state = len(states)
    probabilities = np.full((sink_state + 1, SYMBOLS), 1 / SYMBOLS)
    successors = [[sink_state] * SYMBOLS for _ in probabilities]
    for state_id, state in enumerate(states):
        total = state.counts.total()
        class_counts = _count_by_class(state.counts)
        for symbol, char_class in enumerate(_CLASS_OF if total else ()):
            prior = (1 - _UNSEEN_SHARE) * class_counts[
                char_class
            ] / total / class_sizes[char_class] + _UNSEEN_SHARE / SYMBOLS
            probabilities[state_id, symbol] = (
                state.counts[symbol] + _PRIOR_WEIGHT * prior
            ) / (total + _PRIOR_WEIGHT)
            if char_class in state.children:
                successors[state_id][symbol] = states.index(state.children[char_class])
    return Automaton(np.log(probabilities).tolist(), successors)


def _count_by_class(counts: Counter) -> Counter:
    class_counts = Counter()
    for symbol, count in counts.items():
        class_counts[_CLASS_OF[symbol]] += count
    return class_counts


def _frequency_differences(left: Counter, right: Counter) -> list[float]:
    left_total = left.total()
    right_total = right.total()
    return [
        abs(left[key] / left_total - right[key] / right_total)
        for key in left.keys() | right.keys()
    ]
