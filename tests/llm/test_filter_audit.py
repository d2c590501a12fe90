"""Filter interactions against applying every order to every document."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirocco.llm import filter_audit, queries


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def made_documents(n=150):
    """Documents that fail varied filters, with copies, repeated rows and nulls; made up for the test."""
    draw = random.Random(7)
    texts = [None, "", " ", "short one", "É日 \x00\x85\x1c\xa0x", "x" * 5000]
    for _ in range(n):
        text = " ".join(draw.choice(["word", "Word", "LOUD"]) + str(draw.randrange(draw.choice([5, 1000]))) for _ in range(draw.randint(20, 90)))
        texts.append(text + draw.choice(["", "", " 5% more", "|"]))
    texts += draw.choices(texts, k=60)
    rows = [(i, draw.choice(["a", "b", "", None]), t) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[-1], (None, "a", "short one"), (None, "b", "only here")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rows = tmp_path_factory.mktemp("filters"), made_documents()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(100)] + [(3, 0, 1), (None, 1, 1), (7, None, None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), rows, labels


def test_every_order_equals_applying_it(spark, tables):
    folder, rows, labels = tables
    first = {}
    for i, _, text in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in (0, 1))
    docs = []
    for i, source, text in rows:
        text = text or ""
        found = words(text)
        fails = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i}
        docs.append((source or "", {k for k, v in fails.items() if v}, i is not None and i in good, i is not None and i in toxic))
    want, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                redundant = sum(name in d[1] for d in gone)
                left, gone = [d for d in left if name not in d[1]], gone + removed
                alone = sum(d[0] == part and d[1] == {name} for d in docs)
                want[part, "".join(order), step] = (len(left), len(removed), redundant, alone, sum(d[2] for d in removed), sum(d[3] for d in removed))
                shapley[part, name] += len(removed)
    result = queries.quality_filter_interactions(spark, folder).collect()
    assert len(result) == len(want) == 3 * 600
    for r in result:
        assert tuple(r)[3:9] == want[r["part"], r["filter_order"], r["step"]]
        assert r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]]


def test_counts_equal_plain_counts():
    texts = [t or "" for _, _, t in made_documents()]
    for a in range(0, len(texts), 7):
        part = [t.encode() for t in texts[a : a + 7]]
        found = filter_audit.count_texts(np.frombuffer(b" ".join([*part, b""]), np.uint8), np.cumsum([len(x) + 1 for x in part]) - 1)
        for row, text in zip(zip(*(x.tolist() for x in found)), texts[a : a + 7]):
            w = words(text)
            assert row == (len(w), len(set(w)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)))


def test_measures_replace_columns_and_take_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b a", "mine"), (2, None, "mine")], "doc_id long, text string, N_Words string")
    measured = filter_audit.measure_text(docs)
    assert measured.columns == ["doc_id", "text", "n_words", "n_distinct_words", "n_characters", "n_capitals", "n_symbols"]
    assert {tuple(r)[2:5] for r in measured.collect()} == {(3, 2, 5), (0, 0, 0)}
    keyed = filter_audit.measure_text(docs.limit(0)).withColumn("text_key", F.md5("text"))
    assert filter_audit.audit(filter_audit.later_copies(keyed), {"E": F.col("is_copy")}, "text", F.lit(True), F.lit(False)).count() == 0
