"""How quality filters interact: what each removes, depending on which ran before it.

``measure_text`` gathers what the filters look at. One pass over the UTF-8 bytes looks up each
byte in a table, together with whether a word is open, and learns what the byte does: begin a
word, end one, go on with a character, be a capital or a symbol. The words it finds go into a hash
table that compares the bytes of words with equal hashes, so distinct words are exact.

``later_copies`` marks documents whose text an earlier one has, over the whole table. Rows meet on
the text's hash and the document id together, so a text that a third of all rows share is
spread over all tasks.

``audit`` counts documents by the set of filters they fail, which takes few rows, and works out
every order of the filters from that. Rows with equal ids count each for itself.

A null text is empty. A null part is the empty string. An empty table gives no rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.llm.arrow_columns import encoded, groups, with_computed

SYMBOLS = b"#$%&*|"
WHITE_SPACE = b" \t\n\v\f\r"
# What a byte does; several can hold at once.
BEGINS_WORD, ENDS_WORD, CONTINUES, IS_CAPITAL, IS_SYMBOL = (1 << i for i in range(5))


def _byte_table() -> np.ndarray:
    """What each byte does, by whether a word is open before it."""
    table = np.zeros((2, 256), np.uint8)
    for byte in range(256):
        blank = byte in WHITE_SPACE
        alike = (CONTINUES * (byte & 0xC0 == 0x80)) | (IS_CAPITAL * (65 <= byte <= 90)) | (IS_SYMBOL * (byte in SYMBOLS))
        table[0, byte] = alike | BEGINS_WORD * (not blank)
        table[1, byte] = alike | ENDS_WORD * blank
    return table


BYTE_TABLE = _byte_table()
IN_WORD = ~np.isin(np.arange(256), list(WHITE_SPACE))


def count_texts(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Of each text, its words, distinct words, code points, capitals and symbols.

    ``data`` holds the bytes of all texts, each followed by a space; ``ends`` are the places of those spaces.
    """
    open_word = np.append(False, IN_WORD[data[:-1]])
    done = BYTE_TABLE[open_word.view(np.uint8), data]
    count = lambda places: np.diff(np.searchsorted(places, ends), prepend=0)
    where = lambda what: np.flatnonzero(done & what)
    first, last = where(BEGINS_WORD), where(ENDS_WORD)
    # A word and the white space after it are neighbours in the buffer, so spans are every other stretch.
    bounds = np.append(np.stack([first, last], axis=1).ravel(), len(data))
    stretches = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    words = stretches.take(pa.array(np.arange(0, len(bounds) - 1, 2))).dictionary_encode()
    n_words = count(first)
    of_text = np.repeat(np.arange(len(ends)), n_words)
    kinds = max(1, len(words.dictionary))
    seen = np.unique(of_text * kinds + words.indices.to_numpy())
    distinct = np.bincount(seen // kinds, minlength=len(ends))
    characters = np.diff(ends, prepend=-1) - 1 - count(where(CONTINUES))
    return [n_words, distinct, characters, count(where(IS_CAPITAL)), count(where(IS_SYMBOL))]


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, n_distinct_words, n_characters, n_capitals, n_symbols``. Columns of these names are replaced."""

    def compute(column: pa.Array) -> list[np.ndarray]:
        texts = encoded(column)
        sizes = np.array([len(x) + 1 for x in texts])
        parts = [count_texts(np.frombuffer(b" ".join([*texts[a:b], b""]), np.uint8), np.cumsum(sizes[a:b]) - 1) for a, b in groups(sizes)]
        return [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]

    return with_computed(docs, [text], "n_words long, n_distinct_words long, n_characters long, n_capitals long, n_symbols long", lambda: compute)


def later_copies(texts: DataFrame, id_column: str = "doc_id", key: str = "text_key", flag: str = "is_copy") -> DataFrame:
    """``texts`` with whether a row with a smaller id has the same ``key``, a hash of the text. A null id is neither smaller nor larger."""
    first = texts.groupBy(F.col(key).alias("first_key")).agg(F.min(id_column).alias("first_id"))
    # The distinct texts grow with the corpus, so they are never broadcast.
    joined = texts.join(first.hint("merge"), (F.col(key) == F.col("first_key")) & (F.col(id_column) == F.col("first_id")), "left")
    return joined.withColumn(flag, F.col(id_column).isNotNull() & F.col("first_id").isNull()).drop("first_key", "first_id")


def _steps(names: list[str]) -> list[dict]:
    """Each filter with each set of filters before it, and all orders and steps in which that happens."""
    met = defaultdict(list)
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            met[before, i].append({"filter_order": "".join(names[k] for k in order), "step": step})
            before |= 1 << i
    return [{"before": before, "filter": 1 << i, "met": places} for (before, i), places in met.items()]


def audit(docs: DataFrame, failures: dict[str, Column], part: str, good: Column, toxic: Column) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``failures`` maps short names to conditions, which must not be null. All orders are listed, so it
    takes a handful of filters. ``shapley`` is a filter's share of the removals, summed over all orders:
    a document that fails k filters is removed by each of them in one of k orders.
    """
    failed = sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(failures.values())), F.lit(0))
    counts = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if(good).alias("n_good"), F.count_if(toxic).alias("n_toxic"))
    schema = "array<struct<before int, filter int, met array<struct<filter_order string, step int>>>>"
    steps = F.from_json(F.lit(json.dumps(_steps(list(failures)))), schema)
    each = counts.select("*", F.explode(steps).alias("at")).select("*", "at.before", "at.filter", "at.met")
    passed_before = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    total = lambda condition, x="n": F.sum(F.when(condition, F.col(x)).otherwise(0))
    share = F.expr(f"{factorial(len(failures))} div bit_count(failed)")
    results = each.groupBy("part", "before", "filter").agg(
        total(passed_before & ~fails).alias("kept"), total(passed_before & fails).alias("removed"), total(~passed_before & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(passed_before & fails, "n_good").alias("good_lost"), total(passed_before & fails, "n_toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share).otherwise(0)).alias("shapley"), F.first("met").alias("met"))
    return results.select("part", F.inline("met"), "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
