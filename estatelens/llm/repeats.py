"""Stretches of a text that repeat themselves over and over.

A run is a stretch of consecutive words that repeats with a smallest period and
that no neighbouring word extends.  Runs are found with a suffix automaton.
Its links form a tree in which the path from a prefix of the text to the root
lists all endings of the prefix.  Prefixes are read in order, and each gives
its whole path the colour of its own end, so a colour tells where an ending
occurred last.  Where the old colour of a path segment lies no farther back
than the segment's longest ending reaches, a square ends; squares of one
period that start at the same word are one run.

The tree is cut into heavy paths that keep their segments on a stack, which
takes the place of the splay trees of a link-cut tree: the automaton is
complete before the first path is read, so no links change.

Only words that belong to a repeated stretch reach the automaton.  A run of the
wanted length repeats all its stretches of ``gram_size`` words, so one sort of
hashes rules out the rest of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.llm import wordcodes

MIN_WORDS = 24
MIN_REPEATS = 3


def gram_size(min_words: int, min_repeats: int) -> int:
    """The least number of words that a run has in common with itself one period later."""
    return min_words - min_words // min_repeats


def link_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each automaton state's link and longest length, and the state of each prefix; state 0 is the root."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, prefixes = [-1], [0], []
    last = 0
    for size, word in enumerate(words, 1):
        new = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(size)
        prefixes.append(new)
        state, last = last, new
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = links[state]
        if state < 0:
            continue
        target = moves[state][word]
        if lengths[target] != lengths[state] + 1:
            copy = len(moves)
            moves.append(moves[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = copy
            while state >= 0 and moves[state].get(word) == target:
                moves[state][word] = copy
                state = links[state]
            target = copy
        links[new] = target
    return links, lengths, prefixes


def heavy_tops(links: list[int], lengths: list[int]) -> list[int]:
    """The topmost state of each state's heavy path, which goes on from a state to its largest subtree."""
    order = np.argsort(lengths, kind="stable").tolist()
    sizes, heavy = [1] * len(links), [0] * len(links)
    for state in reversed(order[1:]):
        above = links[state]
        sizes[above] += sizes[state]
        if not heavy[above] or sizes[state] > sizes[heavy[above]]:
            heavy[above] = state
    tops = list(range(len(links)))
    for state in order[1:]:
        if heavy[links[state]] == state:
            tops[state] = tops[links[state]]
    return tops


def find_runs(words: list[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``min_words`` words and ``min_repeats`` (two or more) periods, in order."""
    links, lengths, prefixes = link_tree(words)
    tops = heavy_tops(links, lengths)
    segments: dict[int, list[tuple[int, int]]] = {}  # by heavy path: (longest length, last end), the shortest on top
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes, 1):
        below = 0  # the colour with which the heavy path below begins; a segment may go on across two paths
        while state > 0:
            top, reach = tops[state], lengths[state]
            stack = segments.setdefault(top, [])
            first = stack[-1][1] if stack else 0
            while stack:
                length, before = stack[-1]
                common, period = min(length, reach), end - before
                if common >= period * (min_repeats - 1) and common + period >= min_words and before != below:
                    ends[before - common, period] = end
                if length <= reach:
                    stack.pop()
                if length >= reach:
                    break
            stack.append((reach, end))
            state, below = links[top], first
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def repeated_stretches(codes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Where stretches begin and end (rows of two) that are covered by runs of ``size`` words found twice in their text."""
    words = offsets[-1]
    grams = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    done, wanted, total = 1, size, None
    reach = 0
    while wanted:  # join the hashes of runs of 1, 2, 4, ... words to that of ``size`` words
        if wanted & 1:
            total = grams.copy() if total is None else total * np.uint64(0xC2B2AE3D27D4EB4F) + shifted(grams, reach)
            reach += done
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + shifted(grams, done)
        done, wanted = done * 2, wanted >> 1
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places = np.flatnonzero(np.arange(words) + size <= offsets[1:][texts])
    keys = (total[places] ^ (total[places] >> np.uint64(31))) + texts[places].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = places[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(order) else places
    change = np.bincount(found, minlength=words + 1) - np.bincount(found + size, minlength=words + 1)
    covered = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
    border = np.zeros(words + 1, bool)
    border[offsets] = True
    begins = covered[1:] & (~covered[:-1] | border)
    stops = covered[:-1] & (~covered[1:] | border)
    return np.stack([np.flatnonzero(begins), np.flatnonzero(stops)], axis=1)


def shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate((values[by:], np.zeros(min(by, len(values)), values.dtype)))


def collapsed_texts(texts: pa.Array, min_words: int, min_repeats: int) -> tuple[list[list[dict[str, int]]], pa.Array]:
    """The runs of each text and its words without repeats, joined by single spaces."""
    split = pc.ascii_split_whitespace(texts)
    lists = split.offsets.to_numpy() - split.offsets[0].as_py()
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    lists = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))[lists]
    words = words.filter(real)
    codes = words.dictionary_encode().indices.to_numpy()
    found: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    stay = np.ones(len(words), bool)
    for begin, stop in repeated_stretches(codes, lists, gram_size(min_words, min_repeats)).tolist():
        text = int(np.searchsorted(lists, begin, side="right")) - 1
        for start, length, period in find_runs(codes[begin:stop].tolist(), min_words, min_repeats):
            found[text].append({"start": begin - int(lists[text]) + start, "length": length, "period": period})
            stay[begin + start + period:begin + start + length] = False
    kept = np.concatenate(([0], np.cumsum(stay)))[lists]
    left = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words.filter(pa.array(stay)).cast(pa.string()))
    return found, pc.binary_join(left, " ")


def collapse(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """A struct (runs, text) for each whole text: its runs in order, and the text with one period left of each.

    Words are what stands between ASCII white space; ``start`` counts them from
    0.  A null, empty or blank text has no runs and becomes an empty one.
    """
    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, text string")
    def collapsed(texts: pa.Array) -> pa.Array:
        runs: list[list[dict[str, int]]] = []
        left = [pa.array([], pa.string())]
        for part in wordcodes.slices(wordcodes.plain(texts)):
            own, kept = collapsed_texts(part, min_words, min_repeats)
            runs += own
            left.append(kept)
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.concat_arrays(left)], ["runs", "text"])

    return collapsed(text)
