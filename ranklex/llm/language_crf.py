"""A linear-chain conditional random field that labels each word with a language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ranklex.llm.texts import BYTE_CODES, LOWER, Words, mix, text_bytes, words_of

TABLE = 1 << 17
AFFIXES = (1, 2, 3, 4)


@dataclass
class Features:
    """Weight-table rows of each word: a fixed number per word, and its letter trigrams end to end."""

    fixed: np.ndarray
    grams: np.ndarray
    gram_ends: np.ndarray


def features_of(joined: np.ndarray, words: Words) -> Features:
    """The word itself (the lexicon), its prefixes and suffixes of 1 to 4 bytes, and its trigrams of bytes."""
    codes = BYTE_CODES[LOWER[joined]]
    codes = np.concatenate([codes, np.zeros(4, np.uint64)])
    length = words.end - words.start
    columns = [words.hash]
    for side, at in ((1, words.start), (2, words.end - 1)):
        hashes = np.full(len(at), side, np.uint64)
        for i in range(max(AFFIXES)):
            code = codes[at + i if side == 1 else np.maximum(at - i, 0)]
            hashes = np.where(i < length, mix(hashes * np.uint64(5) + code), hashes)
            if i + 1 in AFFIXES:
                columns.append(hashes + np.uint64(i))
    n_grams = np.maximum(length - 2, 1)
    ends = np.cumsum(n_grams)
    first = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - n_grams - words.start, n_grams)
    grams = codes[first] * np.uint64(3) + codes[first + 1] * np.uint64(7) + codes[first + 2] * np.uint64(11)
    row = lambda hashes: (mix(hashes) >> np.uint64(47)).astype(np.int64)
    return Features(row(np.stack(columns, axis=1)), row(grams), ends)


class LanguageModel:
    """Word weights and transitions; ``labels`` are the languages in the order of the columns."""

    def __init__(self, labels: list[str]) -> None:
        self.labels = labels
        self.weights = np.zeros((TABLE, len(labels)), np.float32)
        self.moves = np.zeros((len(labels), len(labels)), np.float32)

    def evidence(self, features: Features) -> np.ndarray:
        """How much each word alone speaks for each language, as factors of at most 1."""
        score = np.zeros((len(features.fixed), len(self.labels)), np.float32)
        for column in features.fixed.T:
            score += self.weights[column]
        if len(score):
            begins = np.concatenate([[0], features.gram_ends[:-1]])
            score += np.add.reduceat(self.weights[features.grams], begins, axis=0)
        return np.exp(score - score.max(axis=1, keepdims=True))

    def marginals(self, evidence: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Each word's language probabilities given its whole text, by forward-backward.

        Text i has ``length[i]`` words from ``first[i]``.  All texts advance by one
        word at a time together, the longest first, so that those still running
        are a leading part.
        """
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        steps = int(length[0]) if len(length) else 0
        running = np.searchsorted(-length, -np.arange(steps), side="left")
        move = np.exp(self.moves)
        forward = evidence.copy()
        state = np.ones((len(first), len(self.labels)), np.float32)
        for t in range(steps):
            at = first[: running[t]] + t
            state = evidence[at] * (state[: running[t]] @ move if t else 1)
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        later = np.ones((len(first), len(self.labels)), np.float32)
        for t in range(steps - 2, -1, -1):
            n = running[t + 1]
            at = first[:n] + t
            later[:n] = (evidence[at + 1] * later[:n]) @ move.T
            later[:n] /= later[:n].sum(axis=1, keepdims=True)
            forward[at] *= later[:n]
        return forward / forward.sum(axis=1, keepdims=True)


RUN, RUNS = 8, 4


def train(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 0.2, seed: int = 7) -> LanguageModel:
    """Fit a model to texts of known language by gradient steps on the likelihood.

    Training sequences join four runs of eight words; a text's last run is filled
    up from the text's start, so texts of any length take part.  In half of the
    sequences the runs come from random texts, so the transitions learn how
    languages change within a text, and the word weights may not lean on the
    neighbours alone.  Every epoch sees every run, and the halves take turns.
    """
    model = LanguageModel(sorted(set(languages)))
    joined, offsets = text_bytes(pa.array(texts, pa.string()))
    words = words_of(joined, offsets, by_script=True)
    features = features_of(joined, words)
    truth = np.array([model.labels.index(x) for x in languages])[words.text]
    n_runs = -(-words.per_text // RUN)
    nth = np.arange(n_runs.sum()) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    place = (RUN * nth[:, None] + np.arange(RUN)) % np.repeat(words.per_text, n_runs)[:, None]
    runs = np.repeat(words.first[:-1], n_runs)[:, None] + place
    plain = np.resize(runs, (-(-len(runs) // RUNS), RUNS * RUN))
    random = np.random.default_rng(seed)
    seen, seen_moves = np.full(model.weights.shape, 1e-6, np.float32), np.full(model.moves.shape, 1e-6, np.float32)
    begins = np.concatenate([[0], features.gram_ends])
    for epoch in range(epochs):
        mixed = random.permutation(plain[1 - epoch % 2 :: 2].reshape(-1, RUN)).reshape(-1, RUNS * RUN)
        sequences = np.concatenate([plain[epoch % 2 :: 2], mixed])
        for at in np.array_split(random.permutation(sequences), max(1, len(sequences) // 64)):
            flat = at.ravel()
            n_grams = begins[flat + 1] - begins[flat]
            ends = np.cumsum(n_grams)
            grams = features.grams[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - n_grams - begins[flat], n_grams)]
            part = Features(features.fixed[flat], grams, ends)
            evidence = model.evidence(part)
            size = at.shape[1]
            found = model.marginals(evidence, np.arange(len(at)) * size, np.full(len(at), size))
            right = np.eye(len(model.labels), dtype=np.float32)[truth[flat]]
            step = right - found
            rows = np.concatenate([part.fixed.ravel(), grams])
            owner = np.concatenate([np.repeat(np.arange(len(flat)), part.fixed.shape[1]), np.repeat(np.arange(len(flat)), n_grams)])
            used, place = np.unique(rows, return_inverse=True)
            slope = np.stack([np.bincount(place, step[owner, k], len(used)) for k in range(step.shape[1])], axis=1)
            seen[used] += slope**2
            model.weights[used] += rate * slope / np.sqrt(seen[used])
            pairs = lambda x: np.einsum("ntj,ntk->jk", x.reshape(len(at), size, -1)[:, :-1], x.reshape(len(at), size, -1)[:, 1:])
            slope = pairs(right) - pairs(found)
            seen_moves += slope**2
            model.moves += rate * slope / np.sqrt(seen_moves)
    return model
