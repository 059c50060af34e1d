"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each state is a context observed in training. Each observed n-gram is an arc from its context,
weighted by its log probability. A token with no matching arc follows the failure arc, which adds
the backoff weight and drops the context's oldest token. The root has an arc for every token.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT = 0

# Tokens per lane. Lanes are processed in lockstep, so the step count is independent of text length.
LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """``p(w | h) = (c(hw) + a * p(w | shorter h)) / (c(h) + a)``, with a Dirichlet prior of mass a.

    The prior mass is ``strength * c(h) ** growth``. Like the Witten-Bell count of distinct
    continuations, it grows sublinearly with the context count. Unigrams use additive smoothing
    with ``pseudo_count``, and all unseen tokens share one extra vocabulary entry.
    """

    order: int = 3
    strength: float = 4.0
    growth: float = 0.8
    pseudo_count: float = 0.5

    def unigram(self, counts: np.ndarray, n_tokens: int, vocab_size: int) -> np.ndarray:
        """Return smoothed unigram probabilities for the given token counts."""
        return (counts + self.pseudo_count) / (
            n_tokens + self.pseudo_count * (vocab_size + 1)
        )

    def prior(self, counts: np.ndarray) -> np.ndarray:
        """Return the prior mass assigned to the lower-order model for the given context counts."""
        return self.strength * np.maximum(counts, 1) ** self.growth


class NGrams(NamedTuple):
    """The distinct n-grams of one order, with their training ``counts`` and last tokens.

    ``contexts`` and ``suffixes`` index the (n-1)-grams formed by dropping the last and first token,
    respectively.
    """

    counts: np.ndarray
    labels: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray


class BackoffAutomaton:
    """An automaton built from unigrams and higher-order n-grams. Token IDs are unigram indices.

    ``end`` is the end-of-text token, whose state is also the initial context for the next text.
    """

    def __init__(
        self,
        counts: np.ndarray,
        probs: np.ndarray,
        higher_order_ngrams: Iterable[NGrams],
        end: int,
        smoothing: Smoothing,
    ):
        self.end, self.memory = end, smoothing.order - 1
        labels = np.arange(len(counts))
        ngrams = NGrams(counts, labels, np.zeros_like(labels), np.zeros_like(labels))
        arcs = []
        failures = [np.array([ROOT])]
        backoffs = [np.zeros(1)]
        states = targets = np.array([ROOT])
        for order, next_ngrams in enumerate([*higher_order_ngrams, None], 1):
            is_seen = ngrams.counts > 0
            is_state = (
                is_seen
                & ((ngrams.labels != end) | (order == 1))
                & (next_ngrams is not None)
            )
            sources = states[ngrams.contexts]
            backoff_states = targets[ngrams.suffixes]
            states = sum(map(len, failures)) + np.cumsum(is_state) - 1
            targets = np.where(is_state, states, backoff_states).astype(np.int32)
            is_arc = is_seen | (order == 1)
            keys = sources[is_arc] << 32 | ngrams.labels[is_arc]
            arcs.append((keys, np.log10(probs[is_arc]), targets[is_arc]))

            priors = smoothing.prior(ngrams.counts)
            totals = ngrams.counts + priors
            failures.append(backoff_states[is_state])
            backoffs.append(np.log10(priors[is_state] / totals[is_state]))
            if ngrams := next_ngrams:
                backoff_mass = priors[ngrams.contexts] * probs[ngrams.suffixes]
                probs = (ngrams.counts + backoff_mass) / totals[ngrams.contexts]

        keys, self.weights, self.targets = map(np.concatenate, zip(*arcs))
        self.arcs = pd.Index(keys)
        self.failures = np.concatenate(failures)
        self.backoffs = np.concatenate(backoffs)

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in concatenated, ``end``-terminated texts.

        A state depends only on the last ``order - 1`` tokens, so the input is split into lanes
        that each read that much preceding context and then advance in lockstep.
        """
        n_lanes = -(-len(tokens) // LANE_TOKENS)
        padding = (self.memory, n_lanes * LANE_TOKENS - len(tokens))
        padded = np.pad(tokens, padding, constant_values=self.end)
        states = np.full(n_lanes, ROOT)
        step_log_probs = [
            self._advance(states, padded[step::LANE_TOKENS][:n_lanes])
            for step in range(self.memory + LANE_TOKENS)
        ]
        return np.column_stack(step_log_probs[self.memory :]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one token each and return the summed arc weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states[pending] << 32 | labels[pending])
            matched_lanes = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            log_probs[matched_lanes] += self.weights[matched_arcs]
            states[matched_lanes] = self.targets[matched_arcs]
            log_probs[pending] += self.backoffs[states[pending]]
            states[pending] = self.failures[states[pending]]
        return log_probs
