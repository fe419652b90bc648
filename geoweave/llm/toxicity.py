"""Toxic spans and documents from a linear-chain conditional random field.

Every word of a text is clean or toxic.  The field weighs what a word looks
like and how its neighbours are tagged; the forward-backward pass gives each
word the probability of being toxic given its whole surroundings.  A document
scores as high as its surest word, and the words over one half are its
offending spans.

Labels say which documents are toxic, not where.  The words that only toxic
documents use, in many different places, label the tokens that the field learns from.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.samples import held_out, labelled_texts
from geoweave.llm.words import distinct, limit_batches, text_ranges

LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 16
# Words of one chain; longer texts are a row of chains.
CHAIN = 128


def lower(text: str) -> str:
    """``text`` in lower case with every character in its place; İ alone would become two."""
    return text.replace("İ", "i").lower()


def telling_words(texts: list[tuple[str, int]], chance: float = 0.05) -> set[str]:
    """Words that stand in toxic texts so often that it can't be by chance.

    A word counts once for each word it follows, so copies of one text prove
    no more than the text itself.  ``chance`` is how many words of the whole
    vocabulary may pass by accident; a hundredth of a word's texts may be clean.
    """
    share = sum(toxic for _, toxic in texts) / max(1, len(texts))
    if not 0 < share < 1:
        return set()
    after, clean, vocabulary = defaultdict(set), Counter(), set()
    for text, toxic in texts:
        words = LETTERS.findall(lower(text))
        vocabulary.update(words)
        if toxic:
            for before, word in zip(["", *words], words):
                after[word].add(before)
        else:
            clean.update(set(words))
    least = np.log(chance / len(vocabulary)) / np.log(share)
    return {w for w, places in after.items() if len(places) >= max(least, 100 * clean[w])}


def features(words) -> np.ndarray:
    """Buckets of each word's own features: the word, its beginning, its end, its length."""
    hashed = [pd.util.hash_array(np.array(part, dtype=object)) for part in (
        ["w" + w for w in words], ["p" + w[:4] for w in words], ["s" + w[-4:] for w in words], [f"n{min(len(w), 12)}" for w in words])]
    return (np.stack(hashed, axis=1) % np.uint64(BUCKETS)).astype(np.int64)


def chains(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(chain, place in it) of every word of texts of these sizes, and the number of chains."""
    per_text = -(-sizes // CHAIN)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(np.cumsum(per_text) - per_text, sizes) + place // CHAIN, place % CHAIN, int(per_text.sum())


class ToxicField:
    """Two tags, word features and tag transitions."""

    def __init__(self):
        self.weights = np.zeros(BUCKETS, np.float64)
        self.transitions = np.zeros((2, 2))

    def marginals(self, emission: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic; expected transitions between tags.

        ``emission`` is each word's own log-odds.  All chains advance together,
        in odds, so that long texts neither underflow nor take long.
        """
        chain, place, n = chains(sizes)
        own = np.zeros((CHAIN, n))
        own[place, chain] = emission
        there = np.zeros((CHAIN, n), bool)
        there[place, chain] = True
        e, a = np.exp(np.clip(own, -30, 30)), np.exp(self.transitions)
        ahead, behind = np.ones((CHAIN, n)), np.ones((CHAIN, n))
        ahead[0] = e[0]
        for t in range(1, CHAIN):
            ahead[t] = e[t] * (a[0, 1] + a[1, 1] * ahead[t - 1]) / (a[0, 0] + a[1, 0] * ahead[t - 1])
        for t in range(CHAIN - 2, -1, -1):
            later = e[t + 1] * behind[t + 1]
            behind[t] = np.where(there[t + 1], (a[1, 0] + a[1, 1] * later) / (a[0, 0] + a[0, 1] * later), 1)
        odds = ahead * behind
        pair = there[1:]
        x, y = ahead[:-1][pair], (e * behind)[1:][pair]
        joint = np.stack([np.full_like(x, a[0, 0]), a[0, 1] * y, a[1, 0] * x, a[1, 1] * x * y])
        return (odds / (1 + odds))[place, chain], (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)

    def fit(self, texts: list[tuple[str, int]], most: int = 2000, steps: int = 40, rate: float = 0.3, decay: float = 1e-4) -> "ToxicField":
        """Adam on the likelihood of the token labels of ``most`` of the texts, half of them toxic if there are enough.

        They are picked by a hash, so that every script and language has its share.
        """
        told = telling_words(texts)
        mixed = sorted(texts, key=lambda t: (zlib.crc32(t[0].encode()), t))
        some = [x for label in (1, 0) for x in [t for t in mixed if t[1] == label][:most // 2]]
        found = [LETTERS.findall(lower(text)) for text, _ in some]
        sizes = np.array([len(x) for x in found if x], np.int64)
        if not len(sizes):
            return self
        codes, names = distinct([w for x in found for w in x])
        parts, tagged = features(names), np.array([w in told for w in names], float)[codes]
        chain, place, _ = chains(sizes)
        follows = place[1:] > 0
        seen = np.bincount((2 * tagged[:-1] + tagged[1:]).astype(int)[follows], minlength=4).reshape(2, 2)
        state = [[self.weights, 0.0, 0.0], [self.transitions, 0.0, 0.0]]
        for step in range(1, steps + 1):
            p, expected = self.marginals(self.weights[parts].sum(axis=1)[codes], sizes)
            per_word = np.bincount(codes, tagged - p, len(names))
            slopes = (np.bincount(parts.ravel(), np.repeat(per_word, parts.shape[1]), BUCKETS) - decay * self.weights, seen - expected)
            for held, slope in zip(state, slopes):
                held[1], held[2] = 0.9 * held[1] + 0.1 * slope, 0.99 * held[2] + 0.01 * slope * slope
                held[0] += rate * (held[1] / (1 - 0.9 ** step)) / (np.sqrt(held[2] / (1 - 0.99 ** step)) + 1e-3)
        return self

    def read(self, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Score of each text, and (start, end, probability) of its toxic words in characters.

        A field that was fitted on nothing knows no toxic word.
        """
        scores, spans = np.zeros(len(texts)), [[] for _ in texts]
        if not self.weights.any():
            return scores, spans
        for start, end in text_ranges(texts):
            found = [LETTERS.findall(lower(text)) for text in texts[start:end]]
            sizes = np.array([len(x) for x in found], np.int64)
            if not sizes.sum():
                continue
            codes, names = distinct([w for x in found for w in x])
            p, _ = self.marginals(self.weights[features(names)].sum(axis=1)[codes], sizes)
            full, firsts = np.flatnonzero(sizes), np.cumsum(sizes) - sizes
            scores[start + full] = np.maximum.reduceat(p, firsts[full])
            for i in np.flatnonzero(scores[start:end] >= 0.5):
                own = p[firsts[i]:firsts[i] + sizes[i]]
                spans[start + i] = [(*m.span(), float(q)) for m, q in zip(LETTERS.finditer(lower(texts[start + i])), own) if q >= 0.5]
        return scores, spans


def train(documents: DataFrame, labels: DataFrame, toxic: int = 1500, clean: int = 6000) -> ToxicField:
    """Fit on about so many toxic and clean labelled documents outside the held-out fifth."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    return ToxicField().fit(labelled_texts(documents, known, {1: toxic, 0: clean}))


def judge(text: str | Column, field: ToxicField) -> Column:
    """struct<score double, spans array<struct<start, end, probability>>> of each whole text.

    Offsets count characters of the text, end exclusive.  Null,
    empty and wordless texts score 0 and have no spans.
    """
    limit_batches()

    @F.pandas_udf("score double, spans array<struct<start: int, end: int, probability: double>>")
    def toxicity_of(texts: pd.Series) -> pd.DataFrame:
        scores, spans = field.read(texts.fillna("").tolist())
        return pd.DataFrame({"score": scores, "spans": [[{"start": a, "end": b, "probability": p} for a, b, p in x] for x in spans]})

    return toxicity_of(text)
