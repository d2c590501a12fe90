"""Benchmark decontamination with a generalised suffix automaton.

The test items' words go into one automaton. Documents stream through it and it
tracks, at every word, the longest passage ending there that some item also holds.
Where that length reaches the window, the words are hit. Hit stretches are cut
from the text; a document that is mostly test text is removed.

Words: A-Z is lower-cased, then runs of digits, letters a-z and all characters
beyond ASCII. A window is ``window`` consecutive item words; an item of fewer words
is one window as a whole; an item without words is ignored.

Documents never move between tasks. Items reach the executors in blocks of at most
``BLOCK_WORDS`` words, each with its own automaton, so a benchmark of any size fits:
further blocks are further passes over the stream.

Null and empty texts have no words and no hits. Repeated documents are judged each
for itself. Repeated items and item ids count once; an item without id still marks
words, but isn't listed. Without items nothing is hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.llm.arrow_columns import boxed, encoded, unboxed, with_computed

WINDOW = 10
BLOCK_WORDS = 200_000
# Share of hit words from which a document counts as test text and is removed.
MAX_COVERAGE = 0.5

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PAIR_BITS = 22


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class PassageAutomaton:
    """Suffix automaton over the words of several items."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int = WINDOW) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = []
        for item, text in items:
            if ids := [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words((text or "").encode())]:
                texts.append((item, ids))
                self._add(ids)
        self.shortest = min((len(ids) for _, ids in texts), default=window)
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        # Items by the state of their windows, and whole short items by their state.
        self.holders: dict[int, set[str | None]] = {}
        self.short: dict[int, set[str | None]] = {}
        for item, ids in texts:
            a = np.array(ids, np.int64)
            self.pairs[self._pair(a[:-1], a[1:])] = True
            state = 0
            for i, w in enumerate(ids, 1):
                state = self.next[state][w]
                if i >= window:
                    self.holders.setdefault(self._window_state(state), set()).add(item)
            if len(ids) < window:
                self.short.setdefault(state, set()).add(item)
        self.has_short = [False] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.has_short[state] = state in self.short or self.has_short[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.link) - 1

    def _split(self, above: int, w: int, below: int) -> int:
        """The state of the passages of ``above`` followed by ``w``, parted from longer ones."""
        if self.length[below] == self.length[above] + 1:
            return below
        part = self._state(self.length[above] + 1, self.link[below], dict(self.next[below]))
        self.link[below] = part
        while above >= 0 and self.next[above].get(w) == below:
            self.next[above][w] = part
            above = self.link[above]
        return part

    def _add(self, ids: list[int]) -> None:
        last = 0
        for w in ids:
            if w in self.next[last]:
                last = self._split(last, w, self.next[last][w])
                continue
            new, above = self._state(self.length[last] + 1, 0, {}), last
            while above >= 0 and w not in self.next[above]:
                self.next[above][w] = new
                above = self.link[above]
            if above >= 0:
                self.link[new] = self._split(above, w, self.next[above][w])
            last = new

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 2_654_435_761 + b * 40_503) & ((1 << _PAIR_BITS) - 1)

    def stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of ``ids`` long enough for a window in which every two neighbours may occur in an item."""
        least = min(self.window, self.shortest)
        if least < 2:
            inside = ids >= 0
        else:
            inside = self.pairs[self._pair(ids[:-1], ids[1:])] & (ids[:-1] >= 0) & (ids[1:] >= 0)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
        first, end = edges[::2], edges[1::2] + (least >= 2)
        wide = end - first >= least
        return zip(first[wide].tolist(), end[wide].tolist(), strict=True)

    def hits(self, ids: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """``first, end, items`` for each position where a window ends."""
        state = matched = 0
        for i, w in enumerate(ids, 1):
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w not in self.next[state]:
                continue
            state, matched = self.next[state][w], matched + 1
            if matched >= self.window:
                yield i - matched, i, self.holders[self._window_state(state)]
            if self.has_short[state]:
                part = state if matched == self.length[state] else self.link[state]
                while part > 0 and self.has_short[part]:
                    if part in self.short:
                        yield i - self.length[part], i, self.short[part]
                    part = self.link[part]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Flat list of first and end of the united spans."""
    out: list[int] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [first, end]
    return out


def _blocks(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).distinct().toLocalIterator():
        n = len(words((row[1] or "").encode()))
        if block and size + n > most:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += n
    yield block


def find_test_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (first and end of each hit stretch, in words) and ``hit_items`` (ids)."""
    context = docs.sparkSession.sparkContext
    for k, block in enumerate(_blocks(items, item_id, item_text, block_words)):
        sent = context.broadcast(block)
        before = ["hit_words", "hit_items"] if k else []

        def start(sent=sent):
            automaton = PassageAutomaton(sent.value, window)
            known = automaton.vocabulary.get

            def compute(texts: pa.Array, *earlier: pa.Array):
                counts, starts, parts, at = [], [], [np.array([-1])], 1
                for t in encoded(texts):
                    found = words(t)
                    counts.append(len(found))
                    starts.append(at)
                    parts += np.fromiter(map(known, found, repeat(-1)), np.int64, len(found)), [-1]
                    at += len(found) + 1
                ids = np.concatenate(parts)
                spans = [list(zip(x[::2], x[1::2])) for x in earlier[0].to_pylist()] if earlier else [[] for _ in counts]
                held = [set(x) for x in earlier[1].to_pylist()] if earlier else [set() for _ in counts]
                for first, end in automaton.stretches(ids):
                    doc = int(np.searchsorted(starts, first, "right")) - 1
                    shift = first - starts[doc]
                    for a, b, which in automaton.hits(ids[first:end].tolist()):
                        spans[doc].append((a + shift, b + shift))
                        held[doc] |= which
                return counts, [_merged(x) for x in spans], [sorted(x - {None}) for x in held]

            return compute

        docs = with_computed(docs, [text, *before], "n_words long, hit_words array<int>, hit_items array<string>", start)
    # hit_words ends with an end, so the signs alternate to the sum of the lengths.
    return docs.withColumn("n_hit", F.expr("aggregate(hit_words, 0L, (n, x) -> x - n)"))


def _cut(text: str, hit: list[int]) -> str:
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in zip(hit[::2], hit[1::2]):
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_test_passages(docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE,
                         **options) -> DataFrame:
    """``docs`` without hit stretches; documents with a larger share of hit words than ``max_coverage`` go."""
    found = find_test_passages(boxed(docs, text), items, **options)

    def start():
        return lambda texts, hits: [
            [_cut(t, h) if h else t for t, h in zip(texts.to_pylist(), hits.to_pylist(), strict=True)]
        ]

    clean = with_computed(found.filter(F.col("n_hit") <= max_coverage * F.col("n_words")), ["text", "hit_words"], "text string", start)
    return unboxed(clean, docs, text)
