"""Token ids against the tiktoken library, and the texts back from them."""

import base64
import os
import random

import pytest
import tiktoken

from sirocco.llm import byte_bpe

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)


@pytest.fixture(scope="module")
def plain(path):
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def check_ids(texts, path, plain):
    words, at = byte_bpe.vocabulary(path), 0
    counts, ids, ends = byte_bpe.encode_texts(texts, words)
    for text, n in zip(texts, counts.tolist(), strict=True):
        found = ids[at : at + n].tolist()
        assert found == plain.encode_ordinary(text), repr(text[:50])
        sizes = [len(plain.decode_single_token_bytes(x)) for x in found]
        assert ends[at : at + n].tolist() == [sum(sizes[: i + 1]) for i in range(n)] if n < 1000 else ends[at + n - 1] == len(text.encode())
        at += n
    assert at == len(ids)


def test_every_code_point_is_cut_alike(path, plain):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}a {c}1{c} .{c}." for c in points[i : i + 500]) for i in range(0, len(points), 500)]
    for i in range(0, len(texts), 200):
        check_ids(texts[i : i + 200], path, plain)


def test_contractions_and_white_space_are_cut_alike(path, plain):
    draw = random.Random(1)
    signs = "ab1 .'stmdrevl\n\t  é日𝟘\x00\x85\xa0\x1c"
    for _ in range(2000):
        check_ids(["".join(draw.choice(signs) for _ in range(draw.randint(0, 14))) for _ in range(20)], path, plain)


def test_long_texts_and_pieces_are_merged_alike(path, plain, monkeypatch):
    draw = random.Random(2)
    texts = ["x" * 300_000, "", "  " * 50_000 + "end", "".join(draw.choice("etaoin") for _ in range(50_000)), "long words " * 40_000, "日本" * 9000]
    check_ids(texts, path, plain)
    monkeypatch.setattr(byte_bpe, "CACHED_BYTES", 0)
    check_ids(["each piece drops the cache, each piece"], path, plain)


def test_texts_come_back_from_their_ids(spark, plain):
    # The last text names a special token, which is plain text here.
    texts = [None, "", " \n\t ", "ünï 日本 \x00 \x85 it's", "same", "same", "long words " * 40_000, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, f"ids of {i}") for i, t in enumerate(texts)], "doc_id long, text string, Token_Ids string")
    tokens = byte_bpe.encode(docs)
    rows = {r["doc_id"]: r for r in byte_bpe.decode(tokens).collect()}
    assert tokens.columns == ["doc_id", "text", "token_ids", "token_ends"] and len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["token_ids"] == plain.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]).decode() == (text or "")
    assert byte_bpe.encode(docs.limit(0)).count() == 0
