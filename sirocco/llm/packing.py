"""Packing tokenised examples into fixed-length training sequences.

Vector bin packing: a piece of an example has three sizes, its tokens, one segment,
and its loss-bearing tokens; a sequence has a limit for each. Pieces are placed
largest first. Each goes to the open sequence whose remaining room points most in the
direction of the piece's needs: the greatest dot product of both vectors, each scaled
by the limits. If none has room for all three, a new sequence opens.

Examples longer than a sequence are cut: full sequences first, then the rest as a
piece to pack. Each task packs its own rows in windows of ``WINDOW_PIECES`` pieces and
carries sequences with room over to the next window, so no rows move between tasks and
memory is bounded. The last, partly filled sequences of a task are joined by cutting
pieces where the limits allow it.

Null and empty texts are the end-of-text token alone. Repeated rows are packed each
for itself. An empty table gives no sequences.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sirocco.llm.arrow_columns import SLICE_ROWS

VOCABULARY = "byte_bpe_50k.json"
# The vocabulary's split of a text into pieces that merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 0
# The faster encoder can't take white space of about a million characters in a row.
UNBROKEN = 100_000
LONG_BLANK = re.compile(rf"\s{{{UNBROKEN}}}")
WINDOW_PIECES = 1000
# A sequence at least this full isn't carried over to the next window.
FULL_ENOUGH = 0.99


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@functools.cache
def slower_encoder(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@functools.cache
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers JSON file, with its added tokens."""
    with open(path, encoding="utf-8") as f:
        described = json.load(f)
    vocabulary = described["model"]["vocab"]
    added = {x["content"]: x["id"] for x in described["added_tokens"]}
    # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the other bytes in order.
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def text_encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids of a text as the tokenizers library gives them: an added token named in it has its own id."""
    encoder = byte_level_encoder(path)
    added = encoder.special_tokens_set

    def encode(text: str) -> list[int]:
        if len(text) >= UNBROKEN and LONG_BLANK.search(text):
            return slower_encoder(path).encode(text, add_special_tokens=False).ids
        # The plain call is faster, and few texts name such a token.
        return encoder.encode(text, allowed_special="all") if any(x in text for x in added) else encoder.encode_ordinary(text)

    return encode


@dataclass
class Piece:
    """A stretch of one example's tokens."""

    example: object
    total: int
    start: int
    ids: np.ndarray
    loss: int  # Tokens from here on bear loss.

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, max(0, self.start + len(self.ids) - max(self.start, self.loss))

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.example, self.total, self.start, self.ids[:n], self.loss),
            Piece(self.example, self.total, self.start + n, self.ids[n:], self.loss),
        )


def fill_sequences(pieces: list[Piece], limits: Limits, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Packed sequences, and the pieces left for the next window (none if ``last``).

    The open sequence takes the piece with the greatest dot product with its room.
    In the last window a piece that doesn't fit is cut to fill the sequence.
    """
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pieces = sorted(pieces, key=lambda p: len(p.ids), reverse=True)
    needs = np.array([p.needs() for p in pieces], float).reshape(-1, 3) / most
    free = np.ones(len(pieces), bool)
    done: list[list[Piece]] = []
    left: list[Piece] = []
    n_free = len(pieces)
    while n_free:
        room, chosen = np.ones(3), []
        while n_free:
            fits = free & (needs <= room + 1e-9).all(axis=1)
            score = np.where(fits, needs @ room, -1.0)
            k = int(score.argmax())
            if score[k] >= 0:
                chosen.append(pieces[k])
                room = room - needs[k]
                free[k] = False
                n_free -= 1
                continue
            n = int(min(room[0] * limits.tokens, room[2] * limits.loss_tokens) + 1e-6)
            if not last or n < 1 or room[1] * limits.segments < 1 - 1e-6:
                break
            k = int(free.argmax())
            head, pieces[k] = pieces[k].cut(n)
            needs[k] = np.array(pieces[k].needs()) / most
            chosen.append(head)
            room = room - np.array(head.needs()) / most
        if last or 1 - room.min() >= FULL_ENOUGH:
            done.append(chosen)
        else:
            left += chosen
    return done, left


def pack_examples(docs: DataFrame, id_column: str = "doc_id", text: str = "text", prompt: str | None = None,
                  limits: Limits = Limits(), vocabulary: str | None = None) -> DataFrame:
    """One row per piece: the example's id, ``start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the token ids as little-endian 32-bit integers. The tokens of the
    column ``prompt``, if given, come before the text's and bear no loss.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    read = [id_column, text] + ([prompt] if prompt else [])
    rows = docs.select(*read)
    schema = T.StructType([T.StructField(id_column, rows.schema[0].dataType)]).add("start", "long").add("length", "long")
    schema = schema.add("ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        kind = None
        following = TaskContext.get().partitionId() << 32
        waiting: list[Piece] = []

        def rows_of(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal following
            out: list[tuple] = []
            for sequence in sequences:
                at = 0
                for p in sequence:
                    out.append((p.example, p.start, len(p.ids), p.ids.tobytes(), p.total, following, at))
                    at += len(p.ids)
                following += 1
            if out:
                columns = list(zip(*out, strict=True))
                types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            kind = batch.schema.types[0]
            full: list[list[Piece]] = []
            for example, *texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts = [encode(t or "") for t in reversed(texts)]
                ids = np.array([*chain(*parts), END_OF_TEXT], "<u4")
                rest = Piece(example, len(ids), 0, ids, len(parts[0]) if prompt else 0)
                # The longest piece that one sequence can hold.
                while len(rest.ids) >= (most := min(limits.tokens, max(0, rest.loss - rest.start) + limits.loss_tokens)):
                    head, rest = rest.cut(most)
                    full.append([head])
                if len(rest.ids):
                    waiting.append(rest)
            yield from rows_of(full)
            if len(waiting) >= WINDOW_PIECES:
                done, waiting = fill_sequences(waiting, limits, last=False)
                yield from rows_of(done)
        yield from rows_of(fill_sequences(waiting, limits, last=True)[0])

    return rows.mapInArrow(run, schema)
