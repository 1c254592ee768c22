"""Stretches of a text that repeat the same few words at least three times over.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that no
neighbouring word extends and that has at least 24 words and three periods.  Each text is turned
into a grammar by Re-Pair: the most frequent pair of neighbours becomes a symbol until no pair
is left twice, and the rest is paired up evenly, so that one symbol stands for the whole text.
Every run crosses the middle of the smallest symbol that holds it.  So the runs across the middle
of each distinct symbol are worked out once, moved to all places where the symbol stands, and
those that a longer run of the same period covers are dropped.

A run holds some 16 words in a row twice.  Texts without such words have no run, so they need no
grammar.  Null, empty and short texts have no runs.  Texts are taken whole, one at a time.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Words in a row that every run holds twice, and that stand on both sides of a symbol's middle.
TWICE, ANCHOR = 16, 4
RESULT = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string"
)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def repeats_words(words: Sequence[bytes]) -> bool:
    """Whether some ``TWICE`` words in a row may stand twice; never False if they do."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step in (1, 2, 4, 8):  # codes of 2, 4, 8 and 16 words
        codes = codes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + codes[step:]
    codes.sort()
    return bool((codes[1:] == codes[:-1]).any())


def grammar(text: Sequence[int], symbols: int) -> list[tuple[int, int]]:
    """Rules (left, right) whose last one derives ``text``; rule i is the symbol ``symbols + i``."""
    size, held = len(text), list(text)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, pair in enumerate(zip(text, text[1:])):
        places[pair].append(i)
    # Equal counts in order of appearance, so that repeated passages are halved again and again.
    queue = [(-len(at), i, pair) for i, (pair, at) in enumerate(places.items()) if len(at) > 1]
    heapify(queue)
    turn, rules = len(places), []
    while queue:
        count, _, pair = heappop(queue)
        standing, taken = [], -1
        for i in places.pop(pair):
            if held[i] == pair[0] and i != taken and after[i] < size and held[after[i]] == pair[1]:
                standing.append(i)
                taken = after[i]
        if len(standing) < 2:
            continue
        turn += 1
        if len(standing) < -count:  # other pairs have taken some of its places
            places[pair] = standing
            heappush(queue, (-len(standing), turn, pair))
            continue
        symbol, fresh = symbols + len(rules), defaultdict(list)
        rules.append(pair)
        for i in standing:
            gone = after[i]
            held[i], held[gone], after[i] = symbol, -1, after[gone]
            if after[i] < size:
                before[after[i]] = i
                fresh[symbol, held[after[i]]].append(i)
            if before[i] >= 0:
                fresh[held[before[i]], symbol].append(before[i])
        for new, at in fresh.items():
            if len(at) > 1:
                turn += 1
                places[new] = at
                heappush(queue, (-len(at), turn, new))
    rest = [symbol for symbol in held if symbol >= 0]
    while len(rest) > 1:
        odd = rest[len(rest) & ~1 :]
        pairs = list(zip(rest[::2], rest[1::2]))
        rest = [symbols + len(rules) + i for i in range(len(pairs))] + odd
        rules += pairs
    return rules


def shared_starts(pattern: list[int], text: list[int]) -> list[int]:
    """How many first items of ``pattern`` each place of ``text`` starts with."""
    joined = [*pattern, -1, *text]
    size = len(joined)
    shared, left, right = [0] * size, 0, 0
    for i in range(1, size):
        k = min(right - i, shared[i - left]) if i < right else 0
        while i + k < size and joined[k] == joined[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        shared[i] = k
    return shared[len(pattern) + 1 :]


def _runs_into(left: list[int], right: list[int]) -> Iterator[tuple[int, int, int]]:
    """(words left, words right, period) of runs across a middle with a whole period on its right."""
    onward = [*shared_starts(right, right), 0]
    back = shared_starts(left[::-1], right[::-1] + left[::-1])
    for q in range(1, len(right) + 1):
        reach, share = back[len(right) - q], onward[q]
        if reach and reach + share + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
            yield reach, share + q, q


def crossing_runs(left: list[int], right: list[int], rightward: bool = True, leftward: bool = True) -> list[Run]:
    """Runs of ``left + right`` that cross the middle, by their place from its start.

    At least half of a run lies on one side, so it has a whole period there.
    """
    found: dict[tuple[int, int], int] = {}
    sides = [(a, b, q) for a, b, q in _runs_into(left, right)] if rightward else []
    if leftward:
        sides += [(b, a, q) for a, b, q in _runs_into(right[::-1], left[::-1])]
    for a, b, q in sides:
        found[a, b] = min(q, found.get((a, b), q))
    return [Run(len(left) - a, a + b, q) for (a, b), q in found.items()]


def _neighbours(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """The next and the last place with the same ``ANCHOR`` words as each place."""
    size = len(text)
    later, earlier, seen = [size] * size, [-1] * size, {}
    for i, words in enumerate(zip(*(text[k:] for k in range(ANCHOR)))):
        if (last := seen.get(words, -1)) >= 0:
            later[last], earlier[i] = i, last
        seen[words] = i
    return later, earlier


def runs_in(words: Sequence[bytes]) -> list[Run]:
    """All runs in ``words`` by start, then period."""
    if len(words) < LEAST_WORDS or not repeats_words(words):
        return []
    numbers: dict[bytes, int] = {}
    text = [numbers.setdefault(word, len(numbers)) for word in words]
    symbols, rules = len(numbers), grammar(text, len(numbers))
    sizes = [1] * symbols
    for a, b in rules:
        sizes.append(sizes[a] + sizes[b])
    first = {len(sizes) - 1: 0}
    for symbol in range(len(sizes) - 1, symbols - 1, -1):
        a, b = rules[symbol - symbols]
        first.setdefault(a, first[symbol])
        first.setdefault(b, first[symbol] + sizes[a])
    later, earlier = _neighbours(text)
    own: dict[int, list[Run]] = {}
    filled = set()  # symbols with runs in them
    for symbol in range(symbols, len(sizes)):
        if sizes[symbol] < LEAST_WORDS:
            continue
        a, b = rules[symbol - symbols]
        start = first[symbol]
        middle, end = start + sizes[a], start + sizes[symbol]
        # The words beside the middle stand in the run once more, a period further on.
        rightward = later[middle] + ANCHOR <= end
        leftward = middle - ANCHOR >= start and earlier[middle - ANCHOR] >= start
        if (rightward or leftward) and (runs := crossing_runs(text[start:middle], text[middle:end], rightward, leftward)):
            own[symbol] = runs
        if symbol in own or a in filled or b in filled:
            filled.add(symbol)
    found, waiting = set(), [(len(sizes) - 1, 0)]
    while waiting:
        symbol, start = waiting.pop()
        if symbol in filled:
            found.update((run.period, start + run.start, -run.length) for run in own.get(symbol, ()))
            a, b = rules[symbol - symbols]
            waiting += [(a, start), (b, start + sizes[a])]
    runs, reach = [], (0, 0)
    for period, start, length in sorted(found):
        if (period, start - length) > reach:
            runs.append(Run(start, -length, period))
            reach = period, start - length
    return sorted(runs, key=lambda run: (run.start, run.period))


def collapsed(words: Sequence[bytes], runs: Iterable[Run]) -> list[bytes]:
    """``words`` without those that lie in a run after its first period."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return list(words) if kept.all() else [words[i] for i in np.flatnonzero(kept)]


def _summary(text: bytes | None) -> tuple:
    words = (text or b"").split()  # bytes are split at spaces and the characters 9 to 13 only
    runs = runs_in(words)
    hashed = [
        hashlib.sha256(part).hexdigest()
        for part in ("".join(f"{r.start},{r.length},{r.period}\n" for r in runs).encode(), b" ".join(collapsed(words, runs)))
    ]
    if not runs:
        return 0, None, None, None, None, *hashed
    top = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period))
    return len(runs), *top, 1000 * top.length // top.period, *hashed


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 6 + [pa.string()] * 2
    names = [column.split()[0] for column in RESULT.split(", ")]
    for batch in batches:
        rows = [(doc, *_summary(text.as_py())) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document (doc_id, text): their number, the one with most periods, hashes of
    all runs and of the text with each run cut to one period.  Repeated rows give repeated results."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_summaries, RESULT)
