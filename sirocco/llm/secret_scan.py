"""Secrets in text: fixed patterns plus a linear-chain conditional random field.

The patterns find assignments of long values to secret names, access key ids and long
hexadecimal strings. The random field finds secrets of other forms. It tags each token
as the beginning or the inside of a secret, or as outside, from the token's shape, its
neighbours and features of the whole text, and the best tag sequence is decoded with
Viterbi's algorithm. Spans that touch a pattern's span aren't reported twice.

A token can only be part of a secret if it has ``LEAST_TOKEN`` characters or more, with a
digit or a capital after a small letter. Everything else is outside by definition, which
cuts a text into short independent chains: decoding them is the same as decoding the
whole text.

The field learns from the spans that the patterns find in a bounded sample of about
``SAMPLE_DOCS`` documents. During training the neighbours that name a secret are hidden
from every second example, so that the shape alone must suffice there.

Null and empty texts have no spans. Repeated rows are scanned each for itself. Positions
are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.llm.arrow_columns import with_computed
from sirocco.session import saved

KINDS = ("assign", "access", "hex")
FIELD = "field"
SAMPLE_DOCS = 10_000
LEAST_TOKEN = 10
FEATURE_BITS = 14

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_NAMES = re.compile("passw|secret|token|api", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_TOKEN)
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
_BEFORE = re.compile(r"""([A-Za-z_]*)["']?(\s*)([:=]?)\s*["']?$""")
_SHAPES = (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "0"), ("[^Aa0]+", "-"))
OUTSIDE, BEGIN, INSIDE = range(3)

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, then in the order of ``KINDS``."""
    found: list[Span] = []
    if _NAMES.search(text.lower()):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def candidate_chains(text: str) -> list[list[tuple[int, int]]]:
    """Tokens that can be part of a secret; those a single character apart form a chain."""
    chains: list[list[tuple[int, int]]] = []
    for m in _TOKEN.finditer(text):
        if _MIXED.search(m[0]):
            if chains and m.start() - chains[-1][-1][1] <= 1:
                chains[-1].append(m.span())
            else:
                chains.append([m.span()])
    return chains


def text_features(text: str) -> list[str]:
    """Features of the whole text, the same for all of its tokens."""
    marks = sum(text.count(x) for x in "={};:\"'") / max(1, len(text))
    return [f"marks {min(5, int(marks * 100))}", f"long {min(7, len(text).bit_length() // 2)}"]


def token_features(text: str, span: tuple[int, int], whole: list[str], hide_name: bool = False) -> list[int]:
    """Hashed features of one token: shape, neighbours and text."""
    start, end = span
    token = text[start:end]
    shape = token[:256]
    for kind, sign in _SHAPES:
        shape = re.sub(kind, sign, shape)
    digits, capitals = sum(c.isdigit() for c in token), sum(c.isupper() for c in token)
    named = [] if hide_name else [f"before {x}" for x in _BEFORE.search(text[max(0, start - 40) : start].lower()).groups()]
    after = text[end : end + 12].split()[:1]
    features = [
        "any", f"shape {shape[:6]}", f"changes {min(8, len(shape) // 3)}", f"size {min(12, len(token) // 4)}",
        f"digits {8 * digits // len(token)}", f"capitals {8 * capitals // len(token)}", f"start {token[:4]}",
        f"kinds {len(set(shape))}", f"distinct {8 * len(set(token)) // min(64, len(token))}", *named,
        *(f"after {x[0].isalnum()}" for x in after), *whole,
    ]
    return [crc32(x.encode()) & ((1 << FEATURE_BITS) - 1) for x in features]


@dataclass
class SecretField:
    """Weights of the conditional random field."""

    token: np.ndarray  # Feature to score of each tag.
    step: np.ndarray  # Tag to the next tag.

    @classmethod
    def train(cls, chains: list[tuple[list[list[int]], list[int]]], rounds: int = 12, rate: float = 0.2, decay: float = 1e-4) -> SecretField:
        """Stochastic gradient steps on the chains' log-likelihood."""
        field = cls(np.zeros((1 << FEATURE_BITS, 3)), np.zeros((3, 3)))
        field.step[OUTSIDE, INSIDE] = -30.0  # A secret starts with its beginning.
        order = np.random.default_rng(0)
        for n in range(rounds):
            for k in order.permutation(len(chains)):
                features, tags = chains[k]
                at, pairs = field._expected(features)
                for f, p, tag in zip(features, at, tags, strict=True):
                    p = -p
                    p[tag] += 1
                    np.add.at(field.token, f, rate / (1 + n) * (p - decay * field.token[f]))
                if len(tags) > 1:
                    pairs = -pairs
                    np.add.at(pairs, (tags[:-1], tags[1:]), 1)
                    field.step += rate / (1 + n) * pairs
        return field

    def _scores(self, features: list[list[int]]) -> np.ndarray:
        scores = np.array([self.token[f].sum(axis=0) for f in features])
        scores[0, INSIDE] = -30.0
        return scores

    def _expected(self, features: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities of each token, and expected counts of tag pairs."""
        scores = self._scores(features)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for i in range(1, len(scores)):
            forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + self.step, axis=0)
            j = len(scores) - 1 - i
            backward[j] = np.logaddexp.reduce(self.step + scores[j + 1] + backward[j + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        pairs = np.zeros((3, 3))
        for i in range(1, len(scores)):
            pairs += np.exp(forward[i - 1][:, None] + self.step + scores[i] + backward[i] - total)
        return np.exp(forward + backward - total), pairs

    def decode(self, features: list[list[int]]) -> list[int]:
        """The most probable tags."""
        scores = self._scores(features)
        best, back = scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + self.step
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tags = [int(best.argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[Span]:
        found: list[Span] = []
        whole = text_features(text) if (chains := candidate_chains(text)) else []
        for chain in chains:
            for (start, end), tag in zip(chain, self.decode([token_features(text, x, whole) for x in chain]), strict=True):
                if tag == BEGIN:
                    found.append((FIELD, start, end))
                elif tag == INSIDE:
                    found[-1] = (FIELD, found[-1][1], end)
        return found


def labelled_chains(texts: Iterable[str]) -> list[tuple[list[list[int]], list[int]]]:
    """Training chains, tagged by the fixed patterns."""
    out = []
    for text in texts:
        spans, whole = pattern_spans(text), text_features(text)
        for chain in candidate_chains(text):
            tags, held = [], None
            for start, end in chain:
                span = next((x for x in spans if x[1] < end and start < x[2]), None)
                tags.append(OUTSIDE if span is None else INSIDE if span == held else BEGIN)
                held = span
            hide = len(out) % 2 == 1
            out.append(([token_features(text, x, whole, hide) for x in chain], tags))
    return out


def train_on_sample(docs: DataFrame, text: str = "text", sample_docs: int = SAMPLE_DOCS) -> SecretField:
    """A field from about ``sample_docs`` documents; of those without a number only one in ten is used.

    Copies of a text count once, so a text that fills much of the corpus doesn't fill the sample.
    """
    rows = docs.select(F.col(text).alias("text"), F.pmod(F.xxhash64(text), F.lit(1 << 20)).alias("draw"))
    drawn = rows.filter(F.col("draw") < (1 << 20) * min(1.0, sample_docs / max(1, docs.count()))).dropna()
    useful = drawn.filter(F.col("text").rlike("[0-9]{2}") | (F.col("draw") % 10 == 0))
    sample = saved(useful.dropDuplicates(["text"]), "secret-sample")
    return SecretField.train(labelled_chains(sorted(r["text"] for r in sample.toLocalIterator())))


def find_secrets(docs: DataFrame, field: SecretField, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of kind, start and end, by start."""
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def scan(text: str) -> list[dict]:
        found = pattern_spans(text)
        more = [x for x in sent.value.spans(text) if not any(x[1] < e and s < x[2] for _, s, e in found)]
        order = (*KINDS, FIELD)
        every = sorted(found + more, key=lambda x: (x[1], order.index(x[0]))) if more else found
        return [{"kind": k, "start": s, "end": e} for k, s, e in every]

    def start():
        return lambda texts: [[scan(t or "") for t in texts.to_pylist()]]

    return with_computed(docs, [text], "secrets array<struct<kind:string,start:int,end:int>>", start)
