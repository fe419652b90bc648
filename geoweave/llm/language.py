"""Language of whole texts from a bidirectional recurrent network over bytes.

Two gated recurrent layers read the UTF-8 bytes of each word, one from either
end; together they give every byte a probability for each language, and a
document pools those of all its bytes.  The network is trained here, by
backpropagation through time.  Because a word is read on its own, each
distinct word of a batch is read once.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.samples import held_out, labelled_texts
from geoweave.llm.words import distinct, limit_batches, text_ranges

UNDETERMINED = "und"
# Runs of letters; longer runs than MAX_BYTES bytes are read in pieces.
LETTERS = re.compile(r"[^\W\d_]+")
MAX_BYTES = 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Bidirectional GRU with a softmax over languages at every byte."""

    def __init__(self, languages: list[str], hidden: int = 20, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {"out": draw.normal(0, 0.1, (2 * hidden, len(languages))), "out_b": np.zeros(len(languages))}
        for side in ("f", "b"):
            # Per byte: its share of the update gate, the reset gate and the new state.
            self.weights[side + "x"] = draw.normal(0, 0.3, (256, 3 * hidden))
            self.weights[side + "zr"] = draw.normal(0, hidden ** -0.5, (hidden, 2 * hidden))
            self.weights[side + "n"] = draw.normal(0, hidden ** -0.5, (hidden, hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, side: str, letters: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, of words of equal length: (bytes, words, hidden)."""
        h, w = self.hidden, self.weights
        state = np.zeros((letters.shape[1], h), np.float32)
        states = np.empty((*letters.shape, h), np.float32)
        for t in range(len(letters)) if side == "f" else range(len(letters) - 1, -1, -1):
            x = w[side + "x"][letters[t]]
            gates = _sigmoid(x[:, :2 * h] + state @ w[side + "zr"])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h:] + (reset * state) @ w[side + "n"])
            if keep is not None:
                keep.append((t, state, update, reset, new))
            state = states[t] = state + update * (new - state)
        return states

    def label(self, letters: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probabilities of every language at every byte of words of equal length."""
        both = np.concatenate([self._read(side, letters, None if keep is None else keep.setdefault(side, [])) for side in "fb"], axis=2)
        logits = both @ self.weights["out"] + self.weights["out_b"]
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        if keep is not None:
            keep["both"] = both
        return p / p.sum(axis=2, keepdims=True)

    def gradients(self, letters: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over bytes, back through both layers."""
        h, w, keep = self.hidden, self.weights, {}
        error = self.label(letters, keep)
        error[:, np.arange(len(language)), language] -= 1
        error /= letters.size
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["out"] = np.tensordot(keep["both"], error, ((0, 1), (0, 1)))
        grad["out_b"] = error.sum(axis=(0, 1))
        into = error @ w["out"].T
        for side, part in (("f", into[:, :, :h]), ("b", into[:, :, h:])):
            back = np.zeros_like(part[0])
            for t, before, update, reset, new in reversed(keep[side]):
                back = back + part[t]
                d_new = back * update * (1 - new * new)
                d_update = back * (new - before) * update * (1 - update)
                d_mixed = d_new @ w[side + "n"].T
                d_gates = np.concatenate([d_update, d_mixed * before * reset * (1 - reset)], axis=1)
                np.add.at(grad[side + "x"], letters[t], np.concatenate([d_gates, d_new], axis=1))
                grad[side + "zr"] += before.T @ d_gates
                grad[side + "n"] += (reset * before).T @ d_new
                back = back * (1 - update) + d_mixed * reset + d_gates @ w[side + "zr"].T
        return grad

    def fit(self, words: list[bytes], language: np.ndarray, steps: int = 900, batch: int = 256, rate: float = 0.01, seed: int = 11) -> "ByteTagger":
        """Adam over batches of words of one length, drawn by how many words have it."""
        draw = np.random.default_rng(seed)
        sizes = np.array([len(x) for x in words])
        groups = [(np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(len(at), n).T, language[at])
                  for n in np.unique(sizes) for at in [np.flatnonzero(sizes == n)]]
        share = np.array([len(y) for _, y in groups]) / len(words)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            letters, y = groups[draw.choice(len(groups), p=share)]
            at = draw.integers(0, len(y), min(batch, 4 * len(y)))
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(letters[:, at], y[at]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
        return self

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """Sums of the byte probabilities of each word: (words, languages)."""
        sizes = np.array([len(x) for x in words])
        out = np.zeros((len(words), len(self.languages)), np.float32)
        for n in np.unique(sizes):
            at = np.flatnonzero(sizes == n)
            for some in np.array_split(at, len(at) // 8192 + 1):
                letters = np.frombuffer(b"".join(words[i] for i in some), np.uint8).reshape(len(some), n).T
                out[some] = self.label(letters).sum(axis=0)
        return out

    def pool(self, texts: list[str]) -> np.ndarray:
        """Mean probability of every language over all letter bytes of each text; zeros if it has none."""
        out = np.zeros((len(texts), len(self.languages)))
        for start, end in text_ranges(texts):
            words, document = [], []
            for i in range(start, end):
                found = LETTERS.findall(texts[i].lower())
                words += found
                document.append(len(found))
            if not words:
                continue
            codes, names = distinct(words)
            pieces, owner = cut_words(names)
            scores = np.zeros((len(names), len(self.languages)))
            np.add.at(scores, owner, self.score_words(pieces))
            rows = np.repeat(np.arange(start, end), document)
            for k in range(len(self.languages)):
                out[:, k] += np.bincount(rows, scores[codes, k], len(texts))
        total = out.sum(axis=1, keepdims=True)
        return np.divide(out, total, out=out, where=total > 0)


def cut_words(words) -> tuple[list[bytes], np.ndarray]:
    """UTF-8 pieces of at most MAX_BYTES bytes, and the word each belongs to; signs that are no letters have none."""
    pieces, owner = [], []
    for i, word in enumerate(words):
        if word.isalpha() or any(map(str.isalpha, word)):
            raw = word.encode("utf-8", "replace")
            for at in range(0, len(raw), MAX_BYTES):
                pieces.append(raw[at:at + MAX_BYTES])
                owner.append(i)
    return pieces, np.array(owner, np.int64)


def train(documents: DataFrame, per_language: int = 250) -> ByteTagger | None:
    """Fit on about ``per_language`` documents of each language outside the held-out fifth.

    Reads text, lang and, for the split alone, doc_id.  None without any label.
    """
    labels = documents.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_texts(documents, labels, per_language)
    languages = sorted({label for _, label in sample})
    words, language = [], []
    for text, label in sample:
        found, _ = cut_words(LETTERS.findall(text.lower()))
        words += found
        language += [languages.index(label)] * len(found)
    return ByteTagger(languages).fit(words, np.array(language)) if words else None


def identify(text: str | Column, tagger: ByteTagger | None) -> Column:
    """struct<language string, score double> of each whole text.

    ``und`` with score 0 if the text is null or has no letter, or if there was
    nothing to learn from; of equal languages, the first by name.
    """
    limit_batches()

    @F.pandas_udf("language string, score double")
    def language_of(texts: pd.Series) -> pd.DataFrame:
        if tagger is None:
            return pd.DataFrame({"language": [UNDETERMINED] * len(texts), "score": 0.0})
        pooled = tagger.pool(texts.fillna("").tolist())
        best, score = pooled.argmax(axis=1), pooled.max(axis=1)
        names = np.array(tagger.languages, dtype=object)[best]
        return pd.DataFrame({"language": np.where(score > 0, names, UNDETERMINED), "score": np.minimum(score, 1.0)})

    return language_of(text)
