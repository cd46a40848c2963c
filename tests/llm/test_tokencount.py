import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from heliomood.llm import tokencount

FOLDER = os.environ["TOKENIZER_DIR"]


def _brute_force(text, rule):
    """Counts per line from the other library's character offsets, byte by byte."""
    data = text.encode()
    lines = [0]
    for c in data:
        lines.append(lines[-1] + (c == 10))
    encoded = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode(text, add_special_tokens=False)
    counts, at = {line: 0.0 for line in lines[:-1] or [0]}, 0
    for token in encoded.tokens:
        size = len(token)
        touched = lines[at:at + size]
        at += size
        if rule == "split":
            for line in touched:
                counts[line] += 1 / size
        else:
            counts[{"first": touched[0], "last": touched[-1], "most": max(touched, key=lambda x: (touched.count(x), -x))}[rule]] += 1
    return [counts[k] for k in sorted(counts)]


@pytest.mark.parametrize("rule", tokencount.RULES)
def test_lines_against_brute_force(spark, rule):
    rnd = random.Random(6)
    parts = ["Word", " more", "\n", "\n\n", "  \n\n\n ", "é", "漢字", "\t", "!!", "🙂", " 12"]
    texts = [None, "", "\n", "\n\n\n", "no break"] + ["".join(rnd.choice(parts) for _ in range(n)) for n in (5, 30, 300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, section string")
    got = tokencount.count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), rule=rule).toPandas()
    for i, text in enumerate(texts):
        rows = got[got.doc_id == i].sort_values("section")
        assert np.allclose(rows.tokens, _brute_force(text or "", rule))
        lines = [(text or "")[a:b] for a, b in zip(rows.start, rows.end)]
        assert "".join(lines) == (text or "") and all("\n" not in line[:-1] for line in lines)


def test_unknown_rule_and_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    assert tokencount.count_tokens(docs, path).count() == 0
    with pytest.raises(ValueError):
        tokencount.count_tokens(docs, path, rule="none")


def test_long_white_space_has_the_same_tokens(monkeypatch):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    encoding = tokencount._encoding(path)[0]
    rnd = random.Random(9)
    texts = ["".join(rnd.choice(["a", " ", "  ", "\n\n\n", "\t", "\x1c", "b c", "   "]) for _ in range(12)) for _ in range(500)]
    assert len(tokencount.token_ids("a" + " " * 1_200_000 + "b", path)) > 1000
    monkeypatch.setattr(tokencount, "LONG_RUN", re.compile(r"[^\S\x1c-\x1f]{3,}"))
    for t in texts:
        assert tokencount.token_ids(t, path).tolist() == encoding.encode_ordinary(t)
