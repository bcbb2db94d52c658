"""Encoding against tiktoken, and exact round trips."""

import random

import tiktoken

from lakeprofile.llm import byte_pairs


def test_equal_to_tiktoken():
    ranks = byte_pairs.read_ranks(byte_pairs.default_vocabulary())
    known = tiktoken.Encoding("known", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(1)
    signs = " \t\n\r\x0b\x1c\x85 　'abcdestTHE1²½é漢ß#$_-😀İ́"
    texts = ["".join(chance.choices(signs, k=chance.randrange(60))) for _ in range(5000)]
    texts += ["", "a" * 50_000, "unbelievably " * 500, "".join(chance.choices("abcdefghij", k=3000)), "<|endoftext|>", "a\0b c \0 d"]
    coder = byte_pairs.BytePairs(ranks)
    tokens = coder.encode(texts)
    assert [x.tolist() for x in tokens] == [known.encode_ordinary(x) for x in texts]
    assert coder.decode(tokens) == [x.encode() for x in texts]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_KNOWN", 3)
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks(byte_pairs.default_vocabulary()))
    for texts in (["one two three four"], ["one five"], ["two one six"]):
        assert coder.decode(coder.encode(texts)) == [x.encode() for x in texts]


def test_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "Ünï cödé"), (2, "")], "doc_id long, text string").selectExpr("*", "1 as tokens")
    found = byte_pairs.decoded(byte_pairs.encoded(docs)).collect()
    assert sorted((r.doc_id or 0, bytes(r.raw).decode()) for r in found) == [(0, "Ünï cödé"), (1, ""), (2, ""), (2, "")]
    at_once = byte_pairs.encoded(docs, decode=True)
    assert at_once.exceptAll(byte_pairs.decoded(byte_pairs.encoded(docs))).isEmpty() and at_once.count() == 4
    assert byte_pairs.encoded(docs.limit(0)).count() == 0
