"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of the bytes that followed. A
byte's probability comes from the longest known context; if the byte never followed it,
an escape probability leads to the next shorter one, down to equal chances. The
statistics are frozen after training, so the code length of every byte after every
context is worked out once. A text's code length in a language is then a sum of lookups
over all of its bytes, and the shortest code wins.

The trees share their nodes. A model is trained on a bounded sample: about
``SAMPLE_DOCS`` whole documents of each language.

Only letters count: A-Z is lower-cased, and runs of other ASCII characters become one
space. A text that is null or has no letter is ``und`` with score 0. The score is the
language's probability among all learned ones, given equal chances at first. Equal codes
go to the language first in alphabetical order. Without training rows all is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.llm.arrow_columns import with_computed
from sirocco.session import saved

ORDER = 4
SAMPLE_DOCS = 250
# A context seen less often in training has no node of its own.
LEAST_COUNT = 12
UNKNOWN = "und"
BLOCK = 1 << 19

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def folded(text: str) -> bytes:
    return b" ".join(text.encode().translate(_FOLD).split())


@dataclass
class ContextTrees:
    """Frozen code lengths of all languages."""

    languages: list[str]
    symbol: np.ndarray  # Byte to symbol; bytes not seen in training share symbol 0.
    child: np.ndarray  # Node and preceding symbol to the longer context's node; the last node is the dead end.
    bits: np.ndarray  # Node and symbol to code lengths, one for each language.

    @classmethod
    def train(cls, texts: dict[str, list[bytes]], order: int = ORDER, least_count: int = LEAST_COUNT) -> ContextTrees:
        languages = sorted(texts)
        # Every text starts after spaces, as when scored.
        lead = b" " * order
        joined = [lead + lead.join(texts[x]) for x in languages]
        raw = np.frombuffer(b"".join(joined), np.uint8)
        language = np.repeat(np.arange(len(languages)), [len(x) for x in joined])
        symbol = np.zeros(256, np.int32)
        seen = np.unique(raw)
        symbol[seen] = np.arange(1, len(seen) + 1)
        s, width, n_lang = symbol[raw].astype(np.int64), len(seen) + 1, len(languages)

        node, parents, levels = np.zeros(len(s), np.int64), [np.array([-1])], [(0, 1)]
        edges: list[tuple[np.ndarray, np.ndarray]] = []
        counts = [cls._counts(node, s, language, 0, 1, width, n_lang)]
        alive = np.arange(order, len(s))
        for k in range(1, order + 1):
            first = levels[-1][1]
            key = node[alive] * width + s[alive - k]
            keys, which, often = np.unique(key, return_inverse=True, return_counts=True)
            number = np.where(often >= least_count, np.cumsum(often >= least_count) - 1 + first, -1)
            grown = number[which]
            node[alive] = grown
            alive = alive[grown >= 0]
            keys = keys[often >= least_count]
            if not len(keys):
                break
            parents.append(keys // width)  # The shorter context, without the earliest symbol.
            edges.append((keys, np.arange(first, first + len(keys))))
            levels.append((first, first + len(keys)))
            counts.append(cls._counts(node[alive], s[alive], language[alive], first, len(keys), width, n_lang))

        total = levels[-1][1]
        child = np.full((total + 1) * width, total, np.int32)
        for keys, numbers in edges:
            child[keys] = numbers
        bits = np.empty((total, width, n_lang), np.float32)
        for (first, end), above, c in zip(levels, parents, counts, strict=True):
            shorter = bits[above] if first else np.full((1, width, n_lang), np.log2(width))
            n, kinds = c.sum(1, keepdims=True), (c > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                known, escape = np.log2((n + kinds) / c), np.log2((n + kinds) / kinds)
            bits[first:end] = np.where(c > 0, known, shorter + np.where(n > 0, escape, 0))
        return cls(languages, symbol, child.reshape(-1, width), bits)

    @staticmethod
    def _counts(node, s, language, first, n, width, n_lang) -> np.ndarray:
        flat = ((node - first) * width + s) * n_lang + language
        return np.bincount(flat, minlength=n * width * n_lang).reshape(n, width, n_lang).astype(np.float32)

    def code_lengths(self, texts: list[bytes], order: int = ORDER) -> np.ndarray:
        """Bits of each whole text in each language."""
        lead = b" " * order
        s = self.symbol[np.frombuffer(lead + lead.join(texts) + lead, np.uint8)]
        sizes = np.array([len(t) for t in texts], np.int64)
        begin = np.cumsum(sizes + order) - sizes
        out = np.zeros((len(texts), len(self.languages)))
        child, bits, width = self.child.ravel(), self.bits.reshape(-1, len(self.languages)), self.child.shape[1]
        dead = len(self.child) - 1
        # Texts and the spaces between them are alternate segments.
        bounds = np.column_stack([begin, begin + sizes]).ravel()
        for at in range(order, len(s), BLOCK):
            to = min(at + BLOCK, len(s))
            node = np.zeros(to - at, np.int32)
            longest = node
            for k in range(1, order + 1):
                node = child[node * width + s[at - k : to - k]]
                longest = np.where(node < dead, node, longest)
            cost = bits[longest * width + s[at:to]]
            inside = np.searchsorted(bounds, at, "right"), np.searchsorted(bounds, to, "left")
            cuts = np.r_[at, bounds[inside[0] : inside[1]]]
            segment = np.arange(inside[0] - 1, inside[1])
            filled = np.diff(np.r_[cuts, to]) > 0
            sums = np.add.reduceat(cost, cuts[filled] - at, axis=0, dtype=np.float64)
            segment = segment[filled]
            text = segment % 2 == 0
            np.add.at(out, segment[text] // 2, sums[text])
        return out


def train_on_sample(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> ContextTrees | None:
    """A model from about ``sample_docs`` documents of each language; None without any.

    Copies of a text count once. Each language has at least the text drawn first.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(draw).alias("first")).collect()
    if not counts:
        return None
    share = F.create_map(*(x for r in counts for x in (F.lit(r["lang"]), F.lit(max(r["first"], min(1.0, sample_docs / r["n"]))))))
    texts: dict[str, list[bytes]] = {}
    for t, name in saved(rows.filter(draw <= share[F.col("lang")]).dropDuplicates(["lang", "text"]), "language-sample").toLocalIterator():
        texts.setdefault(name, []).append(folded(t))
    return ContextTrees.train(texts) if texts else None


def identify_language(docs: DataFrame, model: ContextTrees | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        trees = sent.value

        def compute(texts: pa.Array):
            rows = texts.to_pylist()
            names, scores = [UNKNOWN] * len(rows), [0.0] * len(rows)
            known = [i for i, t in enumerate(rows) if trees and t and any(map(str.isalpha, t))]
            if known:
                lengths = trees.code_lengths([folded(rows[i]) for i in known])
                best = lengths.argmin(axis=1)
                rest = np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
                for i, k, r in zip(known, best, rest, strict=True):
                    names[i], scores[i] = trees.languages[k], 1 / r
            return names, scores

        return compute

    return with_computed(docs, [text], "lang_pred string, score double", start)
