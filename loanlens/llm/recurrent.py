"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads sequences of codes, each of which stands for a word: what is known about
it, a learned vector of its own and the mean of those of its character sequences.
Code 0 is padding and leaves the state as it is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def sums(rows: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each group, groups being numbered below ``n``."""
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(np.diff(groups[order], prepend=-1))
    total = np.zeros((n, rows.shape[1]), rows.dtype)
    if len(first):
        total[groups[order[first]]] = np.add.reduceat(rows[order], first)
    return total


class Words(NamedTuple):
    """What codes stand for, one row each; the first is padding."""

    known: np.ndarray  # features given from outside
    own: np.ndarray  # number of the word's vector
    grams: np.ndarray  # numbers of the vectors of all character sequences, word after word
    n_grams: np.ndarray  # how many of them each word has, at least one

    def take(self, codes: np.ndarray) -> Words:
        n, ends = self.n_grams[codes], np.cumsum(self.n_grams)
        at = np.arange(n.sum()) + np.repeat(ends[codes] - np.cumsum(n), n)
        return Words(self.known[codes], self.own[codes], self.grams[at], n)


class Network:
    def __init__(self, n_known: int, n_words: int, n_grams: int, size: int = 8, hidden: int = 8, seed: int = 7):
        """``size``: length of the learned vectors of words and character sequences."""
        rng = np.random.default_rng(seed)
        self.hidden, self.n_known, self.size = hidden, n_known, size
        deal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {"attend": deal(2 * hidden, 1)[:, 0], "out": deal(2 * hidden, 1)[:, 0], "bias": np.zeros(1, np.float32)}
        self.weights |= {"word": np.zeros((n_words, size), np.float32), "gram": np.zeros((n_grams, size), np.float32)}
        for way in "fb":  # forwards and backwards
            self.weights |= {f"in_{way}": deal(n_known + 2 * size, 3 * hidden), f"add_{way}": np.zeros(3 * hidden, np.float32), f"own_{way}": deal(hidden, 3 * hidden)}

    def features(self, words: Words) -> np.ndarray:
        grams = np.add.reduceat(self.weights["gram"][words.grams], np.cumsum(words.n_grams) - words.n_grams)
        return np.concatenate([words.known, self.weights["word"][words.own], grams / words.n_grams[:, None].astype(np.float32)], 1)

    def run(self, features: np.ndarray, codes: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each step, (steps, sequences, hidden), in reading order."""
        h, own = self.hidden, self.weights[f"own_{way}"]
        table = features @ self.weights[f"in_{way}"] + self.weights[f"add_{way}"]
        table[0, h : 2 * h] = 40  # padding: the update gate keeps the state
        state = np.zeros((len(codes), h), np.float32)
        states = np.empty((codes.shape[1], len(codes), h), np.float32)
        for t in range(codes.shape[1]) if way == "f" else reversed(range(codes.shape[1])):
            given, before = table[codes[:, t]], state @ own
            gates = sigmoid(given[:, : 2 * h] + before[:, : 2 * h])
            reset, update = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h :] + reset * before[:, 2 * h :])
            if keep is not None:
                keep.append((t, state, before[:, 2 * h :], reset, update, new))
            state = new + update * (state - new)
            states[t] = state
        return states

    def logits(self, features: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.pool(codes, np.concatenate([self.run(features, codes, way) for way in "fb"], 2))[0]

    def pool(self, codes: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, attention and pooled states. Sequences of padding pool zeros."""
        some = codes.T != 0
        attention = np.where(some, states @ self.weights["attend"], -np.inf)
        attention = np.exp(attention - np.where(some.any(0), attention.max(0), 0))
        attention /= np.maximum(attention.sum(0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        return pooled @ self.weights["out"] + self.weights["bias"][0], attention, pooled

    def gradients(self, words: Words, codes: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss, by backpropagation through time."""
        h, w, steps, features = self.hidden, self.weights, {"f": [], "b": []}, self.features(words)
        states = np.concatenate([self.run(features, codes, way, steps[way]) for way in "fb"], 2)
        logits, attention, pooled = self.pool(codes, states)
        error = ((sigmoid(logits) - labels) * importance / importance.sum()).astype(np.float32)
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_score = attention * (states @ w["out"] - pooled @ w["out"]) * error
        found["attend"] = np.einsum("tn,tnh->h", to_score, states)
        to_features = np.zeros_like(features)
        to_states = attention[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
        for k, way in enumerate("fb"):
            later = np.zeros((len(codes), h), np.float32)
            found[f"own_{way}"], inputs = np.zeros_like(w[f"own_{way}"]), np.empty((*codes.T.shape, 3 * h), np.float32)
            for t, state, before, reset, update, new in reversed(steps[way]):
                later = later + to_states[t, :, k * h : (k + 1) * h]
                to_new = later * (1 - update) * (1 - new**2)
                to_update = later * (state - new) * update * (1 - update)
                to_reset = to_new * before * reset * (1 - reset)
                given = np.concatenate([to_reset, to_update, to_new], 1)
                given[codes[:, t] == 0] = 0
                own = np.concatenate([to_reset, to_update, to_new * reset], 1)
                own[codes[:, t] == 0] = 0
                inputs[t] = given
                found[f"own_{way}"] += state.T @ own
                later = later * update + own @ w[f"own_{way}"].T
            by_code = sums(inputs.reshape(-1, 3 * h), codes.T.ravel(), len(features))
            found |= {f"in_{way}": features.T @ by_code, f"add_{way}": by_code.sum(0)}
            to_features += by_code @ w[f"in_{way}"].T
        to_word, to_grams = np.split(to_features[:, self.n_known :], 2, axis=1)
        found["word"] = sums(to_word, words.own, len(w["word"]))
        found["gram"] = sums(np.repeat(to_grams / words.n_grams[:, None], words.n_grams, axis=0), words.grams, len(w["gram"]))
        return found

    def fit(self, words: Words, codes: np.ndarray, labels: np.ndarray, importance: np.ndarray, passes: int, rate: float = 0.01, batch: int = 256, unseen: float = 0.5, seed: int = 7) -> None:
        """Adam over shuffled batches. In each, a share of the words is taken for
        ``unseen`` (vector 0), so that no single word is relied on. Vectors of
        words and characters learn at a fifth of the rate, as few documents have each."""
        rng, moments = np.random.default_rng(seed), {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), batch):
                rows, step = order[at : at + batch], step + 1
                used, own = np.unique(np.append(0, codes[rows]), return_inverse=True)
                met = words.take(used)
                met = met._replace(own=np.where(rng.random(len(used)) < unseen, 0, met.own))
                for name, slope in self.gradients(met, own[1:].reshape(len(rows), -1), labels[rows], importance[rows]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] -= (change * (0.2 if name in ("word", "gram") else 1)).astype(np.float32)
