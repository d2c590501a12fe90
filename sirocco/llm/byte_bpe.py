"""Byte-level BPE token ids of whole texts, and the texts back from their ids.

A text is first cut into pieces that merges never cross: contractions such as ``'re``, runs of
letters, of numbers and of other signs, each with a space before it, and white space. The cut
needs no regular expression. Each code point gets a class from an array, and a small automaton
reads the classes. What a class does to the automaton is a function from state to state. Such
functions can be composed in any grouping, so all texts of a batch are scanned at once: first
within lanes side by side, then over the lanes' totals.

Each distinct piece is merged once, together with others, and then found in a cache. The token ids come with the byte
at which each token ends in the UTF-8 text. These offsets place the tokens again on decoding
and map any span of tokens to its span of text.

Null and empty texts have no tokens. Repeated rows are encoded alike, each for itself. Long
texts and long pieces are encoded whole; merging takes time in proportion to n log n.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import unicodedata
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sirocco.llm.arrow_columns import GROUP_SIZE, groups, with_computed

VOCABULARY = "byte_bpe_50k.tiktoken"
# Room for about 500,000 pieces with their ids.
CACHED_BYTES = 120 << 20
BYTES_BESIDE_PIECE = 200
# Longer pieces, in bytes, are merged by way of a heap.
SHORT_PIECE = 100
NEVER = 1 << 60

WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and numbers that Unicode 16 added, as first and last code points.
NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B
1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF-18CFF
1E5D0-1E5ED 1E5F0-1E5F0"""
NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"

# Classes of a code point. An apostrophe before one or two letters of a contraction has its own, and
# so has white space that ends its run before a visible sign: a space then belongs to what follows.
LETTER, NUMBER, OTHER, SHORT_ENDING, LONG_ENDING, BLANK, LAST_SPACE, LAST_BLANK, END = CLASSES = range(9)
# What the current piece is, so far.
FRESH, LETTERS, NUMBERS, OTHERS, SPACE, BLANKS, ONE_MORE, TWO_MORE = STATES = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a code point of this class, and whether a piece begins with it."""
    if state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if kind in (SHORT_ENDING, LONG_ENDING):
        if state not in (OTHERS, SPACE):
            return (ONE_MORE if kind == SHORT_ENDING else TWO_MORE), True
        kind = OTHER
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS}
    if kind in runs:
        return runs[kind], state not in (runs[kind], SPACE)
    if kind == BLANK:
        return BLANKS, state != BLANKS
    return (SPACE if kind == LAST_SPACE else FRESH), True


class PieceScanner:
    """Finds where pieces begin, in many texts at once."""

    def __init__(self):
        self.classes = np.full(0x110000, OTHER, np.uint8)
        for c in range(0x110000):
            major = unicodedata.category(chr(c))[0]
            if major in "LN":
                self.classes[c] = LETTER if major == "L" else NUMBER
        for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
            for first, last in (x.split("-") for x in ranges.split()):
                self.classes[int(first, 16) : int(last, 16) + 1] = kind
        self.classes[[ord(c) for c in WHITE_SPACE]] = BLANK
        self.begins = np.array([[_step(s, k)[1] for k in CLASSES] for s in STATES])
        # Every function that some run of classes has on the states; the first changes nothing.
        functions = {tuple(STATES): 0}
        single = [tuple(_step(s, k)[0] for s in STATES) for k in CLASSES]
        for f in (found := list(functions)):
            for g in single:
                both = tuple(g[s] for s in f)
                if both not in functions:
                    functions[both] = len(functions)
                    found.append(both)
        self.of_class = np.array([functions[g] for g in single], np.uint32)
        self.composed = np.zeros((len(found), len(found)), np.uint32)
        for f, g in product(found, found):
            self.composed[functions[f], functions[g]] = functions[tuple(g[s] for s in f)]
        self.from_fresh = np.array([f[FRESH] for f in found], np.uint8)

    def states(self, kinds: np.ndarray) -> np.ndarray:
        """The state after each class, from a fresh start."""
        lanes = int(len(kinds) ** 0.5) + 1
        width = -(-len(kinds) // lanes)
        scanned = np.zeros(lanes * width, np.uint32)
        scanned[: len(kinds)] = self.of_class[kinds]
        scanned = np.ascontiguousarray(scanned.reshape(lanes, width).T)
        table, n = self.composed.ravel(), np.uint32(len(self.composed))
        for i in range(1, width):
            scanned[i] = table[scanned[i - 1] * n + scanned[i]]
        before = np.zeros(lanes, np.uint32)
        for lane in range(1, lanes):
            before[lane] = self.composed[before[lane - 1], scanned[-1, lane - 1]]
        return self.from_fresh[table[before * n + scanned]].T.ravel()[: len(kinds)]

    def starts(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """First code point of each piece; ``ends`` are the places after each text, and each is a piece of its own."""
        kinds = self.classes[points]
        kinds[ends] = END
        after = np.append(kinds[1:], np.uint8(END))
        last = np.flatnonzero((kinds == BLANK) & (after != BLANK) & (after != END))
        quotes = np.flatnonzero(points == ord("'"))
        following = np.append(points, [0, 0])
        one, two = following[quotes + 1], following[quotes + 2]
        is_one_of = lambda x, letters: np.isin(x, [ord(c) for c in letters])
        kinds[quotes[is_one_of(one, "stmd")]] = SHORT_ENDING
        kinds[quotes[is_one_of(one, "rv") & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))]] = LONG_ENDING
        kinds[last] = np.where(points[last] == ord(" "), LAST_SPACE, LAST_BLANK)
        before = np.append(np.uint8(FRESH), self.states(kinds)[:-1])
        return np.flatnonzero(self.begins[before, kinds])


class Vocabulary(dict):
    """The token ids of pieces met so far; a mapping from a piece's bytes to its ids as 32-bit integers, in bytes too."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([ranks[bytes([x])] for x in range(256)])
        halves = ((t[:i], t[i:], rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = sorted((ranks[x] << 32 | ranks[y], rank) for x, y, rank in halves if x in ranks and y in ranks)
        self.pairs, self.joined = np.array(pairs).T.copy()
        self.forget()

    def forget(self) -> None:
        """Leaves only the pieces that are tokens themselves."""
        self.clear()
        self.update((token, np.int32(rank).tobytes()) for token, rank in self.ranks.items())
        self.cached = 0

    def look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each of some distinct pieces."""
        if self.cached > CACHED_BYTES:
            self.forget()
        found = list(map(self.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        short = [i for i in new if len(pieces[i]) <= SHORT_PIECE]
        for i, ids in zip(short, self.merge_short([pieces[i] for i in short]), strict=True):
            self[pieces[i]] = found[i] = ids
        for i in new:
            if found[i] is None:
                self[pieces[i]] = found[i] = np.fromiter(self.merge_long(pieces[i]), np.int32).tobytes()
            self.cached += BYTES_BESIDE_PIECE + len(pieces[i]) + len(found[i])
        return found

    def rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], NEVER)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Joins the neighbours with the lowest joint rank, the leftmost first, until none are left; one join a turn in every piece."""
        sizes = np.array([len(x) for x in pieces], np.int64)
        ids, piece = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], np.repeat(np.arange(len(pieces)), sizes)
        rank = lambda left, right: np.where(piece[left] == piece[right], self.rank_of_pairs(ids[left], ids[right]), NEVER)
        every = np.arange(len(ids))
        ranks = rank(every, np.minimum(every + 1, len(ids) - 1)) if len(ids) else ids
        ranks[-1:] = NEVER
        found = [b""] * len(pieces)
        while len(ids):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            counts = np.diff(first, append=len(ids))
            lowest = np.minimum.reduceat(ranks, first)
            if (done := lowest == NEVER).any():
                out = np.repeat(done, counts)
                listed, at = ids[out].astype(np.int32).tobytes(), 0
                for k, n in zip(piece[first[done]].tolist(), (4 * counts[done]).tolist(), strict=True):
                    found[k] = listed[at : at + n]
                    at += n
                ids, piece, ranks, lowest, counts = ids[~out], piece[~out], ranks[~out], lowest[~done], counts[~done]
                if not len(ids):
                    break
            joins = np.flatnonzero(ranks == np.repeat(lowest, counts))
            joins = joins[np.diff(piece[joins], prepend=-1) != 0]
            ids[joins] = ranks[joins]
            stays = np.ones(len(ids), bool)
            stays[joins + 1] = False
            ids, piece, ranks = ids[stays], piece[stays], ranks[stays]
            joins -= np.arange(len(joins))
            for left in (joins, joins[joins > 0] - 1):
                ranks[left] = rank(left, np.minimum(left + 1, len(ids) - 1))
            ranks[-1] = NEVER
        return found

    def merge_long(self, piece: bytes) -> Iterator[int]:
        """The same for one piece, with the pairs that can be joined in a heap."""
        ranks, n = self.ranks, len(piece)
        # The part that starts at i ends at after[i]; 0 marks parts that were joined to the one before.
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(waiting)

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (rank := ranks.get(piece[i : after[after[i]]])) is not None:
                heapq.heappush(waiting, (rank, i, after[after[i]]))

        while waiting:
            _, i, end = heapq.heappop(waiting)
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue
            after[i], after[middle] = end, 0
            if end < n:
                before[end] = i
            offer(before[i])
            offer(i)
        i = 0
        while i < n:
            yield ranks[piece[i : after[i]]]
            i = after[i]


@functools.cache
def scanner() -> PieceScanner:
    return PieceScanner()


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """Read once per Python worker."""
    return Vocabulary(path)


def encode_texts(texts: list[str], words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens of each text, and of all texts in a row the token ids and ends."""
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    after_text = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = scanner().starts(points, after_text)
    data = joined.encode()
    at_byte = starts
    if len(data) > len(points):
        at_byte = np.append(0, np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)))[starts]
    # Equal pieces are looked up once for all texts.
    offsets = pa.py_buffer(np.append(at_byte, len(data)))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    found = words.look_up(pieces.dictionary.to_pylist())
    which = pieces.indices.to_numpy()
    known = np.frombuffer(b"".join(found), np.int32)
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
    n = lengths[which]
    separators = np.searchsorted(starts, after_text)
    n[separators] = 0
    so_far = np.cumsum(n)
    ids = known[np.repeat((np.cumsum(lengths) - lengths)[which] - so_far + n, n) + np.arange(so_far[-1])]
    counts = np.diff(so_far[separators], prepend=0)
    text_start = np.append(0, at_byte[separators[:-1]] + 1)
    # Bytes before a token: those of all tokens up to it, and one separator for each text before.
    ends = np.cumsum(words.sizes[ids]) + np.repeat(np.arange(len(texts)) - text_start, counts)
    return counts, ids, ends.astype(np.int32)


def encode(docs: DataFrame, text: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_ends``, the byte after each token. Columns of these names are replaced."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def start():
        words = vocabulary(path)

        def compute(column: pa.Array) -> list[pa.Array]:
            texts = [t or "" for t in column.to_pylist()]
            parts = [encode_texts(texts[a:b], words) for a, b in groups(np.array([len(t) + 1 for t in texts], np.int64))]
            counts, ids, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            return [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, ends)]

        return compute

    return with_computed(docs, [text], "token_ids array<int>, token_ends array<int>", start)


def decode(tokens: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes of the text that ``encode`` gave ``token_ids`` and ``token_ends`` for."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def start():
        words = vocabulary(path)

        def text_bytes(ids: np.ndarray, ends: np.ndarray) -> bytes:
            out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
            for a in range(0, len(ids), GROUP_SIZE):
                part = ids[a : a + GROUP_SIZE]
                sizes = words.sizes[part]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                out[np.repeat(ends[a : a + GROUP_SIZE] - sizes, sizes) + within] = words.bytes[np.repeat(words.starts[part], sizes) + within]
            return out.tobytes()

        def compute(ids: pa.Array, ends: pa.Array) -> list[list[bytes]]:
            return [[text_bytes(i.values.to_numpy(), e.values.to_numpy()) if i.is_valid else None for i, e in zip(ids, ends, strict=True)]]

        return compute

    return with_computed(tokens, ["token_ids", "token_ends"], "decoded binary", start)
