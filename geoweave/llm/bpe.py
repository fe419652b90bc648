"""Byte-pair encoding of whole texts, with shared prefixes encoded once.

The encoding of a word is known from the last token of each of its prefixes:
drop that token, look at the shorter prefix, and so on.  A prefix has exactly
one last token, the one that byte-pair merging would leave standing beside the
last token of what comes before it.  Words that begin alike share those
states, so the distinct words of a batch form a trie that is walked depth
first, carrying the states of the current path.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from geoweave.llm.words import distinct, gather, limit_batches, text_ranges


def default_tokenizer() -> str:
    """Path of the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# A word of Latin-1 letters, perhaps with one mark after it: composed already,
# and in lower case it is what the normalizer and the pre-tokenizer would give.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?:;]?)")

# Encodings that a worker keeps from batch to batch.
KEPT_WORDS = 200_000


class Encoder:
    """Encodes batches of texts with a BPE vocabulary whose words end in a suffix mark."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        library = Tokenizer.from_file(path)
        self.normalize, self.pre_tokenize = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        model = spec["model"]
        self.end: str = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.made, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            whole, a, b = self.vocab[a + b], self.vocab[a], self.vocab[b]
            self.merges[a, b] = rank
            self.made[whole], self.left[whole], self.right[whole] = rank, a, b
        names = [""] * size
        for name, i in [*self.vocab.items(), *self.special.items()]:
            names[i] = name
        self.names = pa.array(names)
        self.apart: dict[int, bool] = {}
        self.known: dict[str | int, tuple[int, ...]] = {i: (i,) for i in self.special.values()}
        # How the pre-tokenizer writes each byte of a letter beyond ASCII.
        self.bytes = {b: self.pre_tokenize(letter)[0][0][i]
                      for letter in map(chr, range(0xDF, 0x100)) if letter.isalpha()
                      for i, b in enumerate(letter.encode())}

    def _stays_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves tokens ``a`` and ``b`` side by side.

        Undo their merges from the latest to the earliest.  At every moment the
        two pieces that touch must not have been due to merge with each other
        before one of them went into the larger piece.  Of equal merges the
        leftmost comes first.
        """
        x, y, before = a, b, len(self.merges) + 1
        while True:
            if self.merges.get((x, y), before) < before:
                return False
            if self.made[x] > self.made[y]:
                before, x = self.made[x], self.right[x]
            elif self.made[y] >= 0:
                before, y = self.made[y] + 1, self.left[y]
            else:
                return True

    def encode_words(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of each distinct word.

        Sorted words visit their trie depth first.  ``tokens[n]`` and
        ``sizes[n]`` are the last token, and its length, of the first ``n``
        letters of the current path.
        """
        vocab, apart, suffix = self.vocab, self.apart, self.end
        if len(apart) > 500_000:
            apart.clear()
        out: dict[str, tuple[int, ...]] = {}
        path, tokens, sizes = "", [-1], [0]
        for word in sorted(words):
            last = len(word)
            shared = len(os.path.commonprefix((path, word[:-1])))
            del tokens[shared + 1:], sizes[shared + 1:]
            for end in range(shared + 1, last + 1):
                for start in range(end - 1, -1, -1):
                    token = vocab.get(word[start:end] if end < last else word[start:] + suffix)
                    if token is None:
                        continue
                    if start:
                        pair = tokens[start] << 32 | token
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self._stays_apart(tokens[start], token)
                        if not fits:
                            continue
                    tokens.append(token)
                    sizes.append(end - start)
                    break
                else:
                    raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")
            path, ids, at = word[:-1], [], last
            while at:
                ids.append(tokens[at])
                at -= sizes[at]
            tokens.pop()
            sizes.pop()
            out[word] = tuple(ids[::-1])
        return out

    def _pieces(self, chunk: str) -> tuple[str | int, ...]:
        """The words of a run of text without spaces; special tokens stand as their ids."""
        if plain := PLAIN_WORD.fullmatch(chunk):
            word, mark = plain.groups()
            word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.bytes)
            return (word, mark) if mark else (word,)
        for name, i in self.special.items():
            if name in chunk:
                before, after = chunk.split(name, 1)
                return *self._pieces(before), i, *self._pieces(after)
        return tuple(w for w, _ in self.pre_tokenize(self.normalize(chunk))) if chunk else ()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """One list of token ids per text."""
        ids, lengths = [], []
        for start, end in text_ranges(texts):
            chunks, counts = [], []
            for text in texts[start:end]:
                found = text.replace("\n", " ").split(" ")
                counts.append(len(found))
                chunks += found
            codes, names = distinct(chunks)
            del chunks
            pieces = [self._pieces(name) for name in names]
            known = self.known
            if len(known) > KEPT_WORDS:
                known.clear()
                known.update((i, (i,)) for i in self.special.values())
            known |= self.encode_words(list({w for p in pieces for w in p if w not in known}))
            flat, sizes = [], []
            for piece in pieces:
                before = len(flat)
                for w in piece:
                    flat += known[w]
                sizes.append(len(flat) - before)
            sizes = np.array(sizes, np.int64)
            starts, per_chunk = np.cumsum(sizes) - sizes, sizes[codes]
            ids.append(np.array(flat, np.int32)[gather(starts[codes], per_chunk)])
            lengths.append(np.add.reduceat(per_chunk, np.cumsum([0, *counts[:-1]])))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths or [[]]))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids or [np.zeros(0, np.int32)]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' own strings, one space between them: this vocabulary file names no decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """A worker reads a vocabulary once."""
    return Encoder(path)


def encode(text: str | Column, tokenizer: str | None = None) -> Column:
    """array<int>: the token ids of each whole text; null and empty texts have none.

    ``tokenizer`` is the vocabulary file, readable by every Python process.
    """
    path = tokenizer or default_tokenizer()

    limit_batches()

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return encoder(path).encode(pc.fill_null(texts, "").to_pylist())

    return token_ids(text)


def encode_and_decode(text: str | Column, tokenizer: str | None = None) -> Column:
    """struct<ids: array<int>, decoded: string>: the token ids of each whole text and what they decode to.

    Both come from one call, so no plan can encode a text twice.
    """
    path = tokenizer or default_tokenizer()

    limit_batches()

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def token_ids_and_text(texts: pa.Array) -> pa.Array:
        ids = encoder(path).encode(pc.fill_null(texts, "").to_pylist())
        return pa.StructArray.from_arrays([ids, encoder(path).decode(ids)], ["ids", "decoded"])

    return token_ids_and_text(text)


def decode(ids: str | Column, tokenizer: str | None = None) -> Column:
    """string: the text of each list of token ids, special tokens included; null for null."""
    path = tokenizer or default_tokenizer()

    limit_batches()

    @F.arrow_udf("string")
    def token_text(lists: pa.Array) -> pa.Array:
        whole = pa.ListArray.from_arrays(*_dense(lists))
        return pc.if_else(lists.is_valid(), encoder(path).decode(whole), None)

    return token_text(ids)


def _dense(lists: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Offsets from 0 and the values they point into, whatever slice the batch is."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), lists.flatten()
