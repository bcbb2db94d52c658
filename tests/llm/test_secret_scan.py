"""Secret spans against expressions that run over the whole text. All credentials here are made up for the test."""

import random
import re

from lakeprofile.llm.secret_scan import find_secrets, secret_spans, token_checksum

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def whole_text(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_equal_to_expressions_over_the_whole_text():
    chance = random.Random(4)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ": ", ' "', "'", " ", "é", "漢", "\n", "AKIA", "AKIAIOSF", "ABCD1234EFGH", "akia"]
    parts += ["0123456789abcdef", "deadbeefdeadbeef", "x", "tok", "ſecret", "toKen", "😀", "="]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randrange(12)))
        assert [x for x in find_secrets(text) if x[0] in ("assign", "access", "hex")] == whole_text(text), text


def test_checksums_and_private_keys():
    secret = b"a" * 30
    good = "ghp_" + (secret + token_checksum(secret)).decode()
    assert find_secrets(f"é {good}.") == [("checked_token", 2, 42)]
    assert find_secrets(good[:-1] + ("0" if good[-1] != "0" else "1")) == []
    key = "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----"
    assert find_secrets(f"x{key}") == [("private_key", 1, 1 + len(key))]


def test_rows(spark):
    rows = [(1, None), (2, ""), (None, "token=abcdefgh1"), (3, "x" * 300_000 + " token=abcdefgh1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 as spans")
    found = {r.doc_id: [tuple(x) for x in r.spans] for r in secret_spans(docs).collect()}
    assert found == {1: [], 2: [], None: [("assign", 0, 15)], 3: [("assign", 300_001, 300_016)]}
    assert secret_spans(docs.limit(0)).count() == 0
