"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

The distinct words of a batch form a trie.  A depth-first walk computes, for
every prefix, the last token of its encoding; that state depends only on the
states above it, so a prefix shared by many words is encoded once.  A word's
tokens are then read back from its leaf.

The step rests on a property of byte-pair encoding: a sequence of tokens is the
encoding of its text exactly if every two neighbours stay apart when merged on
their own.  So the last token of a prefix is the one ending there that gets on
with the last token of what precedes it.

The vocabulary file is one that the ``tokenizers`` library reads: lower-casing,
white space dropped, a marker at the end of each word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.llm import wordcodes

END = "\n"  # stands for the end-of-word marker; no word of the byte alphabet holds it
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
CACHED_WORDS = 200_000
TRIE_WORDS = 50_000
DECODED_ROWS = 1_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordVocabulary:
    """Tokens, merges and the cached encodings of recent words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"]["end_of_word_suffix"]
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, token in [*vocab.items(), *self.special.items()]:
            self.texts[token] = text
        self.alphabet = {b: c for b, c in enumerate(byte_alphabet())}
        inner = {text.removesuffix(suffix) + END if text != suffix and text.endswith(suffix) else text: token
                 for text, token in vocab.items()}
        # every suffix of a token, with the token's id if it is one itself
        self.endings: dict[str, int] = {}
        for text in inner:
            for i in range(len(text)):
                self.endings.setdefault(text[i:], -1)
        self.endings.update(inner)
        self.sizes = {token: len(text) for text, token in inner.items()}
        self.merged: dict[tuple[int, int], int] = {}
        self.halves = {token: (token, token) for token in inner.values()}
        for merge in spec["model"]["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.merged[pair] = vocab[left + right]
            self.halves[vocab[left + right]] = pair
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        marks = "|".join(regex.escape(t) for t in self.special)
        self.marks = regex.compile(f"({marks})") if marks else None

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens gives these two tokens again.

        Merges are undone in reverse order on both sides of the border; the
        tokens join if some pair across it would have merged earlier.
        """
        newest = len(self.texts)
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < newest:
                return False
            inner_left, inner_right = self.halves[left][1], self.halves[right][0]
            if inner_left == left and inner_right == right:
                return True
            if inner_right == right or (inner_left != left and left > right):
                newest, left = left, inner_left
            else:
                newest, right = right + 1, inner_right

    def spelled(self, word: str) -> str:
        """The word in the byte alphabet, with its end marked."""
        if word.isascii() and word.isprintable():
            return word + END
        return "".join(map(self.alphabet.__getitem__, word.encode())) + END

    def encode_words(self, words: list[str]) -> None:
        """Encode distinct words and keep the results.

        Sorted words are the leaves of their trie in depth-first order, so the
        walk goes back to the prefix that a word shares with the one before it
        and on from there.
        """
        endings, apart, sizes = self.endings, self.apart, self.sizes
        last = [0]  # of the prefix of each length on the current path
        before = ""
        for path, word in sorted((self.spelled(word), word) for word in words):
            end = len(path)
            size, most = 0, min(len(before), end) - 2  # a word's last symbol and its end are one step
            while size < most and path[size] == before[size]:
                size += 1
            del last[size + 1:]
            before = path
            while size < end:
                size += 1
                if size == end - 1:
                    size = end
                start = size - 1
                while True:
                    token = endings[path[start:size]]
                    if token >= 0:
                        if not start:
                            break
                        pair = last[start], token
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self.stays_apart(*pair)
                        if fits:
                            break
                    start -= 1
                last.append(token)
            tokens = [token]
            while start:
                tokens.append(last[start])
                start -= sizes[last[start]]
            tokens.reverse()
            self.known[word] = tuple(tokens)

    def split(self, chunk: str) -> list[str]:
        """The words of a piece of text without ASCII white space."""
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk)
            if "Σ" in chunk:  # lower one character at a time: a final sigma has no rule of its own here
                return WORD.findall("".join(c.lower() for c in chunk))
        return WORD.findall(chunk.lower())

    def learn(self, chunks: list[str]) -> None:
        """Encode pieces of text that are not known yet, each distinct word among them once."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if len(self.apart) > CACHED_WORDS:
            self.apart.clear()
        known = self.known
        parts = {}
        words = []
        for chunk in chunks:
            if chunk in known:
                continue
            if chunk.isalpha() and chunk.isascii() and chunk.islower():
                words.append(chunk)
            else:
                marked = self.marks.split(chunk) if self.marks and "<|" in chunk else [chunk]
                parts[chunk] = [self.split(part) if i % 2 == 0 else self.special[part]
                                for i, part in enumerate(marked)]
        words = list({w for part in parts.values() for own in part if isinstance(own, list)
                      for w in own if w not in known}.union(words))
        for i in range(0, len(words), TRIE_WORDS):
            self.encode_words(words[i:i + TRIE_WORDS])
        for chunk, part in parts.items():
            tokens: list[int] = []
            for own in part:
                if isinstance(own, list):
                    for word in own:
                        tokens += known[word]
                else:
                    tokens.append(own)
            known[chunk] = tuple(tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are case-sensitive
            texts = pc.ascii_lower(texts)
        words, offsets, distinct = wordcodes.coded(pc.ascii_split_whitespace(texts))
        chunks = distinct.to_pylist()
        self.learn(chunks)
        encoded = [self.known[chunk] for chunk in chunks]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        tokens = np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))
        ids = wordcodes.spread(words, np.cumsum(sizes) - sizes, sizes, tokens)
        ends = np.concatenate(([0], np.cumsum(wordcodes.summed(sizes[words], offsets))))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordVocabulary:
    """The vocabulary at ``path``, loaded once per Python worker."""
    return WordVocabulary(path)


def encode(text: Column, path: str) -> Column:
    """Token ids (array of int) of each whole text; null and empty texts have none.

    ``path`` is a vocabulary file present on every machine.  Strings of special
    tokens inside a text become those tokens.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(path)
        for batch in batches:
            done = [words.encode(part) for part in wordcodes.slices(wordcodes.plain(batch))]
            yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))
        wordcodes.release_memory()

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of each list of token ids: the tokens' own texts with a space between; null stays null."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary(path).texts)
        for batch in batches:
            done = []
            for start in range(0, len(batch), DECODED_ROWS):
                rows = batch.slice(start, DECODED_ROWS)
                offsets = pc.subtract(rows.offsets, rows.offsets[0])
                joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(rows.flatten())), " ")
                done.append(pc.if_else(rows.is_valid(), joined, None))
            yield pa.concat_arrays(done) if done else pa.array([], pa.string())

    return texts(ids)
