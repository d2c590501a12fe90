"""Quality rules whose cutoffs have a proven limit on false rejections.

Each rule is a share measured on the whole text (repeated words, symbols, and so on);
a document above the rule's cutoff is rejected. Cutoffs are learned for each stratum,
such as a language, from documents labelled good. Starting at the most lenient, a cutoff
is tightened as long as an exact binomial test shows that it rejects less than its part
of ``max_false_rejection`` of good documents. The first failure ends the sequence, so the
steps need no correction; the error level is divided by the number of rules and strata
(Bonferroni). So with probability ``1 - error`` no stratum loses more good documents than
allowed. A stratum with too few labels to prove that gets no cutoff and keeps its rows.

Two fixed rules come first: documents of fewer than 50 words, or with over half of their
words in repeated three-word windows, always go.

Words are runs of anything but ASCII white space. Null, empty and blank texts have no
words and are rejected. Rows that repeat are judged alike. A null stratum is a stratum of
its own. Without labels only the fixed rules apply.
"""

from __future__ import annotations

from functools import reduce
from math import exp, lgamma, log, log1p
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.llm.arrow_columns import boxed, unboxed, with_computed

MIN_WORDS = 50
MAX_FALSE_REJECTION = 0.04
ERROR = 0.05
# Cutoffs are multiples of 1/STEPS, from 1 down to 1/STEPS.
STEPS = 50

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"
RULES = {
    "repeated words": ("n_repeat_words", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
}

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    pairs = ids[:-2] * len(index) + ids[1:-1]
    if len(index) > 2_000_000:  # Three such ids don't fit 64 bits.
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(index) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(windows, twice)
    return int((np.r_[again, False, False] | np.r_[False, again, False] | np.r_[False, False, again]).sum())


def count_text(text: str) -> tuple[int, ...]:
    """The numbers of ``COUNTS``."""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip(_SPACE)]
    count = lambda what: len(raw) - len(raw.translate(None, what))
    return (
        len(words), len(text) - count(_SPACE), count(_SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        len(lines), count(_CAPITALS),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use."""

    def start():
        return lambda texts: zip(*(count_text(t or "") for t in texts.to_pylist()), strict=True)

    return with_computed(docs, [text], COUNTS, start)


def fixed_failure() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _step(rule: str) -> Column:
    """The number of steps that the rule's share exceeds, rounded up: cutoffs below it reject."""
    part, whole = RULES[rule]
    return F.coalesce(F.ceil(F.least(F.lit(1.0), F.expr(f"try_divide({part}, {whole})")) * STEPS), F.lit(0)).cast("int")


def _at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` trials."""
    each = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(k + 1))
    return min(1.0, sum(map(exp, each)))


def strictest_step(rejected: list[int], n: int, limit: float, error: float) -> int | None:
    """The last step in a row that passes the test; ``rejected`` counts good documents lost at steps STEPS, STEPS - 1, ..."""
    passed = None
    for step, lost in zip(range(STEPS, 0, -1), rejected, strict=True):
        if not n or lost > limit * n or _at_most(lost, n, limit) > error:
            break
        passed = step
    return passed


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
                  max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> dict[object, dict[str, int]]:
    """For each stratum the cutoff step of each rule, from measured documents and ``labels`` (id, quality 0 or 1)."""
    good = labels.filter("quality = 1").select(id_column).distinct()
    rules = F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), _step(r)))))
    held = measured.filter(~fixed_failure()).select(id_column, F.col(stratum).alias("stratum"), rules.alias("rule", "step"))
    counts: dict = {}
    for row in held.join(good, id_column).groupBy("stratum", "rule", "step").count().collect():
        counts.setdefault(row["stratum"], {}).setdefault(row["rule"], np.zeros(STEPS + 1, int))[row["step"]] += row["count"]
    tests = max(1, len(counts) * len(RULES))
    found: dict[object, dict[str, int]] = {}
    for stratum_name, by_rule in counts.items():
        for rule, by_step in by_rule.items():
            lost = [int(by_step[step + 1 :].sum()) for step in range(STEPS, 0, -1)]
            step = strictest_step(lost, int(by_step.sum()), max_false_rejection / len(RULES), error / tests)
            if step is not None:
                found.setdefault(stratum_name, {})[rule] = step
    return found


def judge(measured: DataFrame, cutoffs: dict[object, dict[str, int]], stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed``, and ``kept`` if no rule rejects the document."""
    rejected = F.lit(False)
    for name, steps in cutoffs.items():
        too_high = [_step(rule) > step for rule, step in steps.items()]
        rejected = rejected | (F.col(stratum).eqNullSafe(F.lit(name)) & reduce(or_, too_high))
    return measured.withColumns({"base_failed": fixed_failure(), "kept": ~fixed_failure() & ~rejected})


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", stratum: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """The documents that no rule rejects."""
    narrow = measure(docs.select(id_column, stratum, text), text).drop(text)
    cutoffs = learn_cutoffs(narrow, labels, stratum, id_column)
    measured = measure(boxed(docs, text).withColumn("stratum_of", F.col(f"row.`{stratum}`")))
    return unboxed(judge(measured, cutoffs, "stratum_of").filter("kept"), docs, text)
