import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from heliomood.llm import alignment
from heliomood.session import stored

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up odd texts: signs that one side cuts into bytes, runs of white space, strings of special tokens.
SIGNS = ["a", " ", "  ", "\n", "\t", "don't", "é", "漢字", "😀", "12", "...", "<|endoftext|>", "\xa0", "The ", "²", "²., ", "▁", "<s>", "<0x0A>", "\x00", "word, "]


def brute(text, sides, aligner):
    """Groups of (a ids, b ids), from whole encodings and the lengths of their tokens."""
    found = []
    for encode, spelled in zip(sides, (aligner.a_bytes, aligner.b_bytes)):
        ids, ends = encode(text) if text else [], []
        for i in ids:
            ends.append((ends[-1] if ends else 0) + len(spelled[i]))
        if b"".join(spelled[i] for i in ids) != (" " + (text or "")).encode():
            return []
        found.append(list(zip(ids, ends)))
    groups, low = [], 0
    for cut in sorted({e for _, e in found[0]} & {e for _, e in found[1]}):
        groups.append(tuple([i for i, e in side if low < e <= cut] for side in found))
        low = cut
    return groups


@pytest.fixture(scope="module")
def sides():
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    return (lambda t: a.encode(" " + t, add_special_tokens=False).ids), b.encode


@pytest.mark.parametrize("sent", [1 << 20, 40, 0])
def test_against_brute_force(spark, sides, monkeypatch, sent):
    monkeypatch.setattr(alignment, "SENT_LINKS", sent)
    rnd = random.Random(3)
    texts = [None, "", " ", "x "] + ["".join(rnd.choice(SIGNS) for _ in range(rnd.randint(1, 9))) for _ in range(250)]
    # Ids repeat and one is null; every row still counts for itself.
    docs = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    aligner = alignment.Aligner(A, B)
    groups = [brute(t, sides, aligner) for t in texts]
    links = [Counter((i, j) for x, y in g for i in x for j in y) for g in groups]
    counts = Counter(k for l in links for k in l)
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(n, best.get(i, 0))
    expected = sorted((
        i // 2 or -1, ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g), l.total(),
        sum(m for k, m in l.items() if counts[k] == best[k[0]]), sum(m * counts[k] for k, m in l.items()))
        for i, (g, l) in enumerate(zip(groups, links)))
    aligned = stored(alignment.align(docs, A, B), "aligned")
    got = alignment.rated(aligned, stored(alignment.link_counts(aligned, A, B), "counts"), A, B).collect()
    assert sorted((r.id or -1, r.groups, r.n_links, r.n_best, r.count_sum) for r in got) == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = stored(alignment.align(docs, A, B), "aligned")
    assert alignment.rated(aligned, alignment.link_counts(aligned, A, B), A, B).count() == 0
