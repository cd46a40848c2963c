import math
import random
from collections import Counter

from heliomood.llm import lmscore


def test_word_model_against_brute_force_and_network_beats_it(spark, monkeypatch):
    rnd = random.Random(7)
    # Made-up texts in two vocabularies, so that words tell what follows.
    vocab = [[f"{c}{i}" for i in range(300)] for c in "xé"]
    texts = [" ".join(rnd.choice(vocab[d % 2]) for _ in range(rnd.randint(1, 150))) for d in range(900)]
    texts += [None, "", "Only NEW words\there\x0bx\x1cy", "x1 " * 3000]
    monkeypatch.setattr(lmscore, "TABLE_WORDS", 520)
    monkeypatch.setattr(lmscore, "NETWORK_WORDS", 448)
    monkeypatch.setattr(lmscore, "SHARD_WORDS", 30_000)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    training = docs.where("doc_id % 7 != 2")
    got = {r.doc_id: r for r in lmscore.log_likelihoods(docs, training).collect()}
    split = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i % 7 != 2 for w in t)
    total = sum(counts.values())
    assert len(got) == len(texts)
    for i, t in enumerate(split):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), rel_tol=1e-9)
    unseen = [r for i, r in got.items() if i % 7 == 2 and i < 900]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in lmscore.log_likelihoods(docs, docs.limit(0)).collect()}
    assert got[1].n_tokens == 3 and got[1].n_known == 0 and got[1].base_score == 0 and math.isfinite(got[1].score)
    assert lmscore.log_likelihoods(docs.limit(0), docs).count() == 0


def test_network_learns_from_every_training_text(spark):
    for doc in (1, 2):
        docs = spark.createDataFrame([(doc, "a b c d " * 200), (100, "a b c d " * 50)], "doc_id long, text string")
        r = lmscore.log_likelihoods(docs, docs.where(f"doc_id = {doc}")).where("doc_id = 100").first()
        assert r.score > r.base_score + 1
