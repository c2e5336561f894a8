"""A linear-chain conditional random field with two tags: 0 (fine) and 1 (toxic).

With two tags only the ratio of tag 1 to tag 0 matters, so a forward or backward message is
one number per token, and many sequences are run side by side, one token position at a time.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np

PREFIXES = (4, 5, 6)
MAX_LOGIT = 25.0


def keys_of(word: str) -> list[str]:
    """The features of a word: itself and its beginnings."""
    return [f"={word}", *(f"{word[:k]}-" for k in PREFIXES if len(word) >= k)]


@dataclass
class ChainCrf:
    """``weights`` add to the logit of tag 1; ``moves[i, j]`` is the log weight of tag j after tag i."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def __post_init__(self):
        self.beginnings = {k.lstrip("=")[:PREFIXES[0]] for k in self.weights}

    def logits(self, sentence: list[str]) -> np.ndarray:
        """The logit of each word; only words that begin like a weighted one differ from the bias."""
        out, known = np.full(len(sentence), self.bias), self.beginnings
        for at in [k for k, w in enumerate(sentence) if w[:PREFIXES[0]] in known]:
            out[at] = self._logit(sentence[at])
        return out

    def _logit(self, word: str) -> float:
        return self.bias + sum(self.weights.get(k, 0.0) for k in keys_of(word))

    def marginals(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of tag 1 for each token of sequences laid end to end."""
        forward, backward = messages(logits, lengths, self.moves)
        odds = forward * backward
        return odds / (1 + odds)


def messages(logits: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward (own token included) and backward (excluded) ratios of tag 1 to tag 0."""
    odds = np.exp(np.clip(logits, -MAX_LOGIT, MAX_LOGIT))
    forward, backward = np.ones(len(odds)), np.ones(len(odds))
    order = np.argsort(-lengths, kind="stable")
    size = lengths[order]
    first = (np.cumsum(lengths) - lengths)[order]
    last = first + size - 1
    (m00, m01), (m10, m11) = np.exp(moves)
    longest = int(size[0]) if len(size) else 0
    # running[t]: how many sequences have more than t tokens.
    running = len(size) - np.searchsorted(size[::-1], np.arange(longest), side="right")
    if longest:
        at = first[:running[0]]
        forward[at] = odds[at]
    for t in range(1, longest):
        at = first[:running[t]] + t
        r = forward[at - 1]
        forward[at] = odds[at] * (m01 + m11 * r) / (m00 + m10 * r)
        at = last[:running[t]] - t
        r = odds[at + 1] * backward[at + 1]
        backward[at] = (m10 + m11 * r) / (m00 + m01 * r)
    return forward, backward


def fit(sentences: list[list[str]], tags: list[np.ndarray], *, rounds: int = 60, rate: float = 0.2,
        ridge: float = 1e-4) -> ChainCrf:
    """Maximise the regularised likelihood of tagged token sequences by Adam."""
    sentences, tags = [s for s in sentences if s], [t for t in tags if len(t)]
    if not sentences:
        return ChainCrf({}, -MAX_LOGIT)
    words: dict[str, int] = {}
    ids = np.array([words.setdefault(w, len(words)) for s in sentences for w in s])
    lengths, y = np.array([len(s) for s in sentences]), np.concatenate(tags).astype(int)
    seen = Counter(k for w in words for k in keys_of(w))
    tagged = {k for w in {w for w, t in zip((w for s in sentences for w in s), y) if t} for k in keys_of(w)}
    # Features never seen with tag 1 say no more than the bias does, unless they share a beginning with one.
    keys = {k: n for n, k in enumerate(sorted(k for k in seen if k in tagged))}
    at = np.array([(n, keys[k]) for w, n in words.items() for k in keys_of(w) if k in keys]).reshape(-1, 2).astype(int)
    starts = np.zeros(len(ids), bool)
    starts[np.cumsum(lengths) - lengths] = True
    follow = np.flatnonzero(~starts)
    theta = np.concatenate([np.zeros(len(keys)), [np.log((y.sum() + 1) / len(y) / 4)], np.zeros(4)])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    observed = np.bincount(2 * y[follow - 1] + y[follow], minlength=4)
    for step in range(1, rounds + 1):
        word_logit = theta[-5] + np.bincount(at[:, 0], theta[at[:, 1]], len(words))
        logits, moves = word_logit[ids], theta[-4:].reshape(2, 2)
        forward, backward = messages(logits, lengths, moves)
        p = forward * backward / (1 + forward * backward)
        a, b = forward[follow - 1], np.exp(np.clip(logits[follow], -MAX_LOGIT, MAX_LOGIT)) * backward[follow]
        joint = np.exp(moves).ravel()[:, None] * np.array([np.ones_like(a), b, a, a * b])
        rest = np.bincount(ids, y - p, len(words))
        slope = np.concatenate([np.bincount(at[:, 1], rest[at[:, 0]], len(keys)), [rest.sum()],
                                observed - (joint / joint.sum(0)).sum(1)]) / len(ids) - ridge * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = {k: float(theta[n]) for k, n in keys.items() if abs(theta[n]) > 1e-3}
    return ChainCrf(weights, float(theta[-5]), theta[-4:].reshape(2, 2).copy())
