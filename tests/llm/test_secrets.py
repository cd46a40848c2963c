import hashlib
import random
import re
import string

import pytest

from heliomood.llm import secrets

# All texts and credentials here are made up for the tests.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6, 2),
    ("access", re.compile("AKIA[A-Z0-9]+"), 20, 0), ("hex", re.compile("[0-9a-f]+"), 24, 0)]


def _base(text):
    found = [(m.start(), k, m.end()) for k, (_, p, least, group) in enumerate(PATTERNS)
             for m in p.finditer(text or "") if len(m[group]) >= least]
    return [f"{PATTERNS[k][0]}:{a}:{b}" for a, k, b in sorted(found)]


@pytest.fixture(scope="module")
def ratios(spark):
    rnd = random.Random(1)
    names = "user session handler cache buffer index reader writer config value count table column".split()
    plain = [(0, rnd.choice(["", "_", "-"]).join(rnd.choice(names) for _ in range(3))) for _ in range(3000)]
    noise = [(1, "".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(30))) for _ in range(3000)]
    return secrets.fit(spark.createDataFrame(plain + noise, "label int, value string"))


def test_known_forms_against_python_patterns(spark, ratios):
    rnd = random.Random(2)
    bits = ["password", "TOKEN", "api_key", "apikey", "secret", " ", "  ", ":", "=", "'", '"', "abc", "abcdef12", "é", "🙂",
            "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "\n", "-", ".", "ſecret=abcdefgh", "K"]
    texts = [None, "", "secret=token: abcdefgh", "token: ab token: abcdefgh", "AKIAAKIA" + "Z" * 15, "f" * 24, "f" * 23,
             "password=" + "a" * 5000] + ["".join(rnd.choice(bits) for _ in range(40)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _x string")
    for r in secrets.scan(docs, ratios).select("text", "spans").collect():
        names = [*secrets.KINDS, secrets.RANDOM]
        assert [f"{names[s.kind]}:{s.start}:{s.end}" for s in r.spans if s.kind < 3] == _base(r.text)
        assert all(r.text[s.start:s.end].endswith(s.value) for s in r.spans)


def test_random_strings_are_told_from_identifiers(spark, ratios):
    rnd = random.Random(3)
    noise = ["".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(32)) for _ in range(200)]
    plain = ["session_handler_cache_reader", "configvaluecountcolumn", "user-table-index-buffer-writer"]
    docs = spark.createDataFrame([(f"see {w} here",) for w in noise + plain], "text string")
    found = {r.text: r.spans for r in secrets.scan(docs, ratios).collect()}
    assert sum(any(s.kind == 3 for s in found[f"see {w} here"]) for w in noise) >= 195
    assert not any(found[f"see {w} here"] for w in plain)


def test_redaction_and_edge_cases(spark, ratios):
    key = "AKIA" + "Q7" * 8
    docs = spark.createDataFrame([(f"é {key} and password='{'ab12' * 7}' end",), ("clean",), (None,), (key,)], "text string")
    got = [r.text for r in secrets.redacted(secrets.scan(docs, ratios)).collect()]
    assert got == ["é [secret] and [secret]' end", "clean", None, "[secret]"]
    assert secrets.fit(docs.limit(0).selectExpr("1 as label", "text as value")) == [0.0] * 128 * 128


def test_document_digest(spark, tmp_path):
    texts = ["x password=abcdef12 y", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"file://{tmp_path}/documents.parquet")
    for r in secrets.document_secrets(spark, f"file://{tmp_path}").collect():
        want = _base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex"))


def test_rare_secrets_give_samples(spark, monkeypatch):
    monkeypatch.setattr(secrets, "SECRET_DOCS", 3)
    keys = {i: f"{i:03d}" + "ab12" * 7 for i in (100, 200)}
    docs = spark.createDataFrame([(i, f"some ordinary words {keys.get(i, '')}") for i in range(400)], "doc_id long, text string")
    samples = secrets.labelled_samples(docs).where("label = 1").collect()
    assert {r.value for r in samples} == set(keys.values())
