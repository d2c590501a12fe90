"""Each operator on small rows, against a plain version, an exact round trip or held-out rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sirocco.llm import (
    decontamination, html_extraction, language_id, line_dedup, packing, quality, secret_scan, sharding, simhash, warc,
)
from sirocco.session import scratch_dir

DOCS = "doc_id long, text string, size string, hit_words string"
# Null, empty, blank, repeated and very long texts, made up for the tests.
ODD = [None, "", " \n\t ", "same text here", "same text here", "x" * 300_000, "long words " * 40_000, "ünï 日本 \x00 \x85", "\n\n\n"]


def made_texts(n=120, seed=3):
    """Invented prose of few words, so that passages repeat."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    return [" ".join(draw.choice(words) + draw.choice(["", "", "", ".", "\n"]) for _ in range(draw.randint(1, 150))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", "column") for i, t in enumerate(ODD + made_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def by_id(df, column="text"):
    return {r["doc_id"]: r[column] for r in df.collect()}


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_words", [20, 100_000])
def test_test_passages_equal_plain_search(spark, docs, block_words):
    texts = by_id(docs)
    source = item_words(texts[len(ODD) + 5] or "") + item_words(texts[len(ODD) + 6] or "")
    items = [("a", " ".join(source[:14])), ("b", " ".join(source[3:30])), ("c", "W1 w2"), ("c", "W1 w2"), (None, "w7, w7"),
             ("d", ""), ("e", None), ("f", "same TEXT here"), ("g", "w3 w4 w5 w3 w4")]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = {r["doc_id"]: r for r in decontamination.find_test_passages(docs, table, block_words=block_words).collect()}
    for doc, text in texts.items():
        words, hit, held = item_words(text), set(), set()
        places = defaultdict(list)
        for i, w in enumerate(words):
            places[w].append(i)
        for item, passage in items:
            whole = item_words(passage)
            n = min(10, len(whole))
            for k in range(len(whole) - n + 1 if whole else 0):
                for i in places[whole[k]]:
                    if words[i : i + n] == whole[k : k + n]:
                        hit.update(range(i, i + n))
                        held.add(item)
        row = found[doc]
        assert (row["n_words"], row["n_hit"], row["hit_items"]) == (len(words), len(hit), sorted(held - {None}))


def test_removed_test_passages_leave_the_rest(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    rows = [(1, f"Before it: {passage.upper()}! After " + "more " * 20, "s", "h"), (2, passage, "s", "h"), (3, None, "s", "h"), (4, "Clean.", "s", "h")]
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    clean = decontamination.remove_test_passages(spark.createDataFrame(rows, DOCS), items)
    assert clean.columns == ["doc_id", "text", "size", "hit_words"]
    assert by_id(clean) == {1: "Before it: ! After " + "more " * 20, 3: None, 4: "Clean."}
    assert set(by_id(clean, "hit_words").values()) == {"h"}


def test_shards_hold_all_rows_in_equal_sizes(spark, docs):
    rows = sharding.balanced_shards(docs.filter("length(text) < 1000 or text is null"), shards=4, cell_bytes=500).collect()
    assert len(rows) == docs.count() - 2
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) <= 2 * 1000
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.balanced_shards(docs.limit(0)).count() == 0


def test_archives_give_back_every_capture(spark):
    long = "<p>é WARC/1.1\r\n\r\n</p>" * 80
    pages = [(1, "http://a.example/1 2", long), (2, "http://a.example/2", long), (3, None, None), (4, "http://a.example/4", ""),
             (5, "http://a.example/5", "short"), (6, "http://b.example/6", "short"), (7, "http://b.example/7", long + "!"), (7, "http://b.example/7", long + "!")]
    path = scratch_dir(spark, "test-captures")
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = [r.asDict(True) for r in warc.assemble_captures(warc.read_records(spark, path)).collect()]
    assert len(rows) == len(pages)
    ids = {r["response"]["record_id"]: int(r["metadata"]["payload"].split()[1]) for r in rows}
    for r in rows:
        main, page = r["response"], int(r["metadata"]["payload"].split()[1])
        html = (dict((p[0], p[2]) for p in pages)[page] or "").encode()
        assert main["payload_length"] == len(html) and main["digest_matches"] is not False
        assert r["request"]["concurrent_to"] == r["metadata"]["concurrent_to"] == main["record_id"]
        assert (main["type"], ids.get(main["refers_to"])) == (("revisit", 2) if page == 1 else ("response", None))
        assert page == 1 or main["payload"] == html


def test_packed_tokens_are_the_texts_tokens(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    tokenizer.encode_special_tokens = True
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=50)
    rows = packing.pack_examples(docs.filter("doc_id <> 5"), limits=limits).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in by_id(docs.filter("doc_id <> 5")).items():
        ids = [x for _, part, _ in sorted(pieces[doc]) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {n for *_, n in pieces[doc]} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 50 and len(parts) <= 3


def test_added_tokens_named_in_a_text_have_their_own_id():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer, encode = Tokenizer.from_file(path), packing.text_encoder(path)
    for text in ["<|endoftext|>", "It ends  <|endoftext|>  here<|endoftext|><|endoftext|>\n", "<|endoftext| >", "plain  text", "", " " * 1_000_000 + "end", "\n\t" * 600_000, "x" * 300_000]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_prompt_tokens_bear_no_loss(spark):
    rows = spark.createDataFrame([(i, "answer " * 5, "question " * 30) for i in range(8)], "doc_id long, text string, prompt string").coalesce(1)
    packed = packing.pack_examples(rows, prompt="prompt", limits=packing.Limits(tokens=1000, segments=9, loss_tokens=20)).collect()
    assert max(Counter(r["sequence_id"] for r in packed).values()) >= 2


def test_secrets_of_patterns_and_of_other_forms(spark):
    # All credentials are made up.
    draw = random.Random(1)
    code = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    train = [f"some words token = {code(40)} and page2020.example.com or version_10.2.33 here" for _ in range(300)]
    field = secret_scan.SecretField.train(secret_scan.labelled_chains(train))
    text = f'é API-key; apikey: "abcdefghijkl", PASSWORD=short AKIA{"A1" * 7} {"0a" * 8}'
    docs = spark.createDataFrame([(1, text), (2, None), (3, f"key ghp_{code(36)} end"), (4, "see page2021.example.com")], "doc_id long, text string")
    found = by_id(secret_scan.find_secrets(docs, field), "secrets")
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[1] if s["kind"] != "field"] == [
        ("assign", 'apikey: "abcdefghijkl'), ("access", "AKIA" + "A1" * 7), ("hex", "0a" * 8)]
    assert found[2] == found[4] == [] and [s["kind"] for s in found[3]][:1] in (["field"], ["hex"])


def test_best_tags_equal_trying_all(seed=0):
    rng = np.random.default_rng(seed)
    field = secret_scan.SecretField(rng.normal(size=(1 << secret_scan.FEATURE_BITS, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 1000, (6, 4)).tolist()
    scores = field._scores(features)
    value = lambda tags: sum(scores[i][t] for i, t in enumerate(tags)) + sum(field.step[a, b] for a, b in zip(tags, tags[1:]))
    every = [[k // 3**i % 3 for i in range(6)] for k in range(3**6)]
    assert field.decode(features) == max(every, key=value)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_rows", [2, 4096])
def test_fingerprint_links_connect_all_within_radius(spark, bucket_rows):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(80)}
    for x in list(prints):
        for _ in range(3):
            x ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(x)
    signed = {x - (1 << 64) if x >> 63 else x: x for x in prints}
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), bucket_rows=bucket_rows).collect()

    def groups(pairs):
        root = {x: x for x in prints}
        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[top(a)] = top(b)
        return {frozenset(y for y in prints if top(y) == top(x)) for x in prints}

    every = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert groups((signed[r["src"]], signed[r["dst"]]) for r in links) == groups(every)


def test_near_duplicate_groups(spark, docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    texts = by_id(docs)
    assert len(rows) == len(texts)
    group = {r["doc_id"]: r["component_id"] for r in rows}
    for r in rows:
        if r["doc_id"] != 6:
            assert r["fingerprint"] % (1 << 64) == plain_fingerprint(texts[r["doc_id"]])
    assert group[0] == group[1] == group[2] == group[8] == 0 and group[3] == group[4] == 3
    kept = by_id(simhash.one_of_each_group(docs))
    assert set(kept) == set(group.values())


def test_repeated_chunks_go_after_their_first_place(spark):
    passage = "\n".join(f"shared line {i} of the passage" for i in range(12))
    long_line = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"one\n{passage}\nend one"), (2, f"two\nmore\n{passage}\nend two"), (3, f"three\n{long_line}\nlast"), (4, f"{long_line}\nfour"),
            (5, None), (6, ""), (7, "\n\n\n\n"), (8, "\n\n\n\n"), (9, "single"), (10, "single")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean, before = by_id(line_dedup.remove_repeated_chunks(docs)), dict(rows)
    assert {k: v for k, v in clean.items() if k not in (2, 4)} == {k: v for k, v in before.items() if k not in (2, 4)}
    assert clean[4] == "four"
    assert len(clean[2]) < len(before[2]) / 2 and clean[2].startswith("two") and clean[2].endswith("end two")


def test_passage_amid_a_paragraph_goes_and_short_phrases_stay(spark):
    words = lambda name, n: " ".join(f"{name}{i}" + ("." if i % 7 == 6 else "") for i in range(n))
    passage, listed = words("shared", 84), ", ".join("abcdefgh" * 30)
    rows = [(1, f"{words('x', 40)} {passage} {words('y', 40)}"), (2, f"{words('v', 31)} {passage} {words('w', 33)}"),
            (3, f"{words('p', 40)} {listed}"), (4, f"{words('q', 40)} {listed}"), (5, f"{words('r', 40)} shared0 shared1."), (5, None)]
    clean = {r["text"] for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean >= {text for i, text in rows if i != 2} and len(clean) == len(rows)
    cut = (clean - {text for _, text in rows}).pop()
    assert cut.startswith(words("v", 31)) and cut.endswith(words("w", 33)) and cut.count("shared") < 42


def test_short_passages_go_wherever_they_start(spark):
    """Passages of 51 words amid other text: cut out of sentences, without any punctuation, and in Chinese."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9)))
    prose = lambda n: " ".join(word() + draw.choice([""] * 7 + [",", "."]) for _ in range(n))
    plain = lambda n: " ".join(word() for _ in range(n))
    chinese = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9FA5)) + ("\uff0c" if i % 9 == 8 else "") for i in range(n))
    rows, passages = [], {}
    for made, n, joint in [(prose, 51, " ")] * 60 + [(plain, 80, " ")] * 20 + [(chinese, 90, "")] * 20:
        passage = made(n)
        for _ in range(2):
            rows.append((len(rows), joint.join([made(70), passage, made(70)])))
        passages[len(rows) - 1] = passage
    clean = by_id(line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(clean[i] == text for i, text in rows if i not in passages)
    left = [i for i, passage in passages.items() if len(clean[i]) > len(rows[i][1]) - len(passage) / 3]
    assert len(left) <= 3


def test_passages_go_up_to_their_edges(spark):
    """Passages that start and end amid a clause leave less than a few words, and take nothing of the text around them."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(4, 9)))
    prose = lambda n: " ".join(word() + ("." if i % 12 == 6 else "") for i in range(n))
    rows, around = [], {}
    for i in range(40):
        passage = prose(120)
        for doc in (2 * i, 2 * i + 1):
            around[doc] = prose(40), prose(40)
            rows.append((doc, " ".join([around[doc][0], passage, around[doc][1]])))
    clean = by_id(line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    for doc, text in rows:
        before, after = around[doc]
        assert clean[doc].startswith(before + " ") and clean[doc].endswith(after)
        left = len(clean[doc]) - len(before) - len(after) - 1
        assert clean[doc] == text if doc % 2 == 0 else left <= 2 * line_dedup.MIN_CHUNK


def test_chunks_of_equal_hash_are_compared_by_bytes(spark, monkeypatch):
    """With a poor hash, chunks of other texts look like repeats. They stay, while a real repeat goes."""
    monkeypatch.setattr(line_dedup, "_chunk_key", lambda chunk: F.when(chunk.startswith("shared"), F.xxhash64(chunk)).otherwise(F.lit(0)))
    line = lambda name, i: f"{name} line {i} with several words in it"
    text = lambda *names: "\n".join(line(name, i) for name in names for i in range(12))
    rows = [(1, text("first")), (2, text("second")), (3, text("third", "shared")), (4, text("shared"))]
    clean = by_id(line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: clean[i] for i in (1, 2, 3)} == dict(rows[:3]) and clean[4] == ""


def test_chunks_join_to_the_text(docs):
    rows = docs.select("text", line_dedup.line_chunks(F.col("text")).alias("chunks")).collect()
    assert all(r["text"] is None or "".join(r["chunks"]) == r["text"] for r in rows)


def test_quality_counts_equal_plain_counts():
    for text in [t or "" for t in ODD[:5] + ODD[7:]] + made_texts(40) + ["a b c a b c", "a a a a", "x\nx\n \n#$ x"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert quality.count_text(text)[:5] == want


def test_cutoffs_keep_the_promised_share(spark):
    draw = random.Random(2)
    prose = lambda: " ".join(f"w{draw.randrange(10**6)}" for _ in range(60))
    rows = [(i, prose() + (" #$%" * 40 if i % 4 == 0 else ""), "a" if i < 3000 else None) for i in range(3100)] + [(9999, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(3100)], "doc_id long, quality int")
    measured = quality.measure(docs).cache()
    cutoffs = quality.learn_cutoffs(measured, labels)
    assert set(cutoffs) == {"a"}  # The stratum without a language has too few labels.
    kept = by_id(quality.judge(measured, cutoffs), "kept")
    assert all(kept[i] == (i % 4 > 0) for i in range(3000)) and all(kept[i] for i in range(3000, 3100)) and not kept[9999]
    assert set(by_id(quality.keep_good(docs, labels))) == {i for i, k in kept.items() if k}


def test_false_rejection_bound_is_exact():
    n, limit, error = 400, 0.02, 0.05
    most = max(k for k in range(20) if quality._at_most(k, n, limit) <= error)
    exact = lambda k: sum(float(np.prod([(n - j) / (j + 1) for j in range(i)])) * limit**i * (1 - limit) ** (n - i) for i in range(k + 1))
    assert exact(most) <= error < exact(most + 1)


def test_code_lengths_equal_walking_the_contexts():
    texts = {"x": [b"abab abba abab"] * 9, "y": [b"bcbc cbbc bcbc"] * 9}
    model = language_id.ContextTrees.train(texts, least_count=2)
    s = b"    " + b"abcb zab"
    parts = [b"    " + b"    ".join(texts[x]) for x in model.languages]
    joined, symbols = b"".join(parts), len(set(b"".join(parts))) + 1
    language = [k for k, part in enumerate(parts) for _ in part]
    for k in range(2):

        def bits(context, byte):
            places = range(4 if context else 0, len(joined))
            following = Counter(joined[i] for i in places if language[i] == k and joined[i - len(context) : i] == context)
            n, kinds = sum(following.values()), len(following)
            if following[byte]:
                return np.log2((n + kinds) / following[byte])
            return (bits(context[1:], byte) if context else np.log2(symbols)) + (np.log2((n + kinds) / kinds) if n else 0)

        def known(context):
            while context and sum(joined[i - len(context) : i] == context for i in range(4, len(joined))) < 2:
                context = context[1:]
            return context

        total = sum(bits(known(s[i - 4 : i]), s[i]) for i in range(4, len(s)))
        assert model.code_lengths([b"abcb zab"])[0][k] == pytest.approx(total, rel=1e-4)


def test_blocks_do_not_change_code_lengths(monkeypatch):
    texts = [t.encode() for t in made_texts(30)] + [b""]
    model = language_id.ContextTrees.train({"x": texts[:10], "y": texts[10:20]})
    whole = model.code_lengths(texts)
    monkeypatch.setattr(language_id, "BLOCK", 37)
    assert np.allclose(whole, model.code_lengths(texts), rtol=1e-5)


def test_languages_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    rows = language_id.identify_language(docs.filter(held), language_id.train_on_sample(docs.filter(~held))).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95 and all(0 <= r["score"] <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 --"), (4, "² ½ ①")], "doc_id long, text string")
    assert set(by_id(language_id.identify_language(odd, None), "lang_pred").values()) == {"und"}


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><div class=top>Daily News</div><nav><a href=/>Home</a></nav>
<div class="story"><h1>Title {0}</h1><p>First&nbsp;&amp; {0}<br>line<p>Second   <b>part</b> {0}</div>
<div class="post-comments"><p>Nice {0}!</p></div><aside>More</aside><div>Contact us</div><form>Name</form><footer>End {0}</footer></body></html>"""


def test_template_and_furniture_go(spark):
    pages = [(i, f"http://news.example/{i}", PAGE.format(i)) for i in range(12)]
    pages += [(20, None, None), (21, "x", ""), (22, "http://one.example/", "<main><h1>A</h1>Text<p>B</main>C"), (23, "http://one.example/", "<div>" * 3000 + "deep")]
    texts = {r["page_id"]: r["main_text"] for r in html_extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"Title {i}\nFirst & {i} line\nSecond part {i}" for i in range(12))
    assert (texts[20], texts[21], texts[22], texts[23]) == ("", "", "A\nText\nB", "deep")


@pytest.mark.parametrize("html, text", [
    ("<p title=it's>Hello</p>", "Hello"), ('<p title="a > b" lang=en>Hello<br/>there<img alt = \'<x>\'></p>', "Hello there"),
    ("<p " + 'a="b" ' * 5000 + "<b>Hello</b>", None),
    ('<p>Whole<div id="disqus_thread"><p>Nice!</div><div id=respond>Reply</div><section class="comment-thread"><p>Bad!</section>', "Whole"),
    ('<html class="no-search"><body class="has-sidebar search"><p>Whole', "Whole"),
    ('<body><article class="post has-comments related"><h2 id="social-effects">Effects</h2><h2 id="comments">On comments</h2><p>Whole</article>', "Effects\nOn comments\nWhole"),
    ('<div class="sidebar"><article><p>Whole</article></div>', "Whole"),
    ('<div class="widget"><main class="search"><p>Whole</main></div>', "Whole"),
    ('<article><header class="entry-header"><h1>Title</h1></header>Whole<div class="comments"><article>Nice!</article></div></article>', "Title\nWhole"),
    ('<div class="site-header">Menu</div><p>Whole<div role="navigation">More</div><div class="cookie-notice">Cookies</div>', "Whole"),
])
def test_names_of_pages_and_articles_hide_nothing(html, text):
    found = html_extraction.main_text(html)
    assert found == text if text is not None else found.endswith("Hello")


def test_template_of_large_and_odd_pages_goes_only_in_its_slots(spark):
    story = lambda i: "".join(f"<p>Part {k} of {i}</p>" for k in range(1200 if i % 2 else 3))
    page = lambda i, lead: f"<div class=top>Daily News</div><div>{lead}</div><div class=story><p>Daily News</p>{story(i)}</div><div>Contact us</div>"
    leads = {i: "Contact us" if i == 4 else f"Lead {i}" for i in range(12)}
    # Every page starts its story with other words, but for one that repeats the page's name.
    pages = [(i, f"http://big.example/{i}", page(i, x).replace("<p>Daily News", "<p>Daily News" if i == 5 else f"<p>Start {i}")) for i, x in leads.items()]
    pages += [(50, "http://big.example/odd", "<p>Not found")] + [(60 + i, "http://copies.example/", "<p>One page") for i in range(5)]
    texts = {r["page_id"]: r["main_text"] for r in html_extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, lead in leads.items():
        parts = [f"Part {k} of {i}" for k in range(1200 if i % 2 else 3)]
        assert texts[i].split("\n") == [lead, "Daily News" if i == 5 else f"Start {i}", *parts]
    assert texts[50] == "Not found" and {texts[60 + i] for i in range(5)} == {"One page"}
