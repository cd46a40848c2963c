import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from heliomood.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("lengths,targets", [
    ([50_000, 20_000, 7, 3333], None), ([5000, 5000, 5000], [0.7, 0.2, 0.1]), ([1], None), ([64 * 9], None),
    ([0, 10_000, 3], [1.0, 1.0, 0.0]), ([900, 1, 1, 1, 1, 1], None), ([], None)])
def test_schedule_gives_every_token_one_place(lengths, targets):
    phases = packing.schedule(lengths, targets, window=64, cycle=8)
    places = defaultdict(set)
    for q, n in enumerate(lengths):
        expected = 0
        for start, length, window, offset in packing.pieces(phases, q, 0, n):
            assert start == expected and length > 0
            expected += length
            span = set(range(offset, offset + length))
            assert not places[window] & span
            places[window] |= span
        assert expected == n
    full, short = divmod(sum(lengths), 64)
    assert [len(places[w]) for w in range(len(places))] == [64] * full + [short] * (short > 0)
    assert all(max(p) == len(p) - 1 for p in places.values())


def test_windows_hold_target_shares_with_deficits_under_one_token():
    quota = np.array([3000, 900, 196])
    sent = packing._cycle(quota, 16, 256)
    assert (sent.sum(1) == 256).all() and (sent.sum(0) == quota).all()
    owed = np.arange(1, 17)[:, None] * quota / 16 - sent.cumsum(0)
    assert np.abs(owed).max() < 1


def test_pack_restores_every_document(spark):
    rnd = random.Random(8)
    words = "The don't ÉTÉ naïve 12345 !!! co-op \t x　y é ~~".split(" ")
    rows = [(i, None if i == 5 else " ".join(rnd.choice(words) for _ in range(rnd.choice([0, 3, 40, 900]))),
             rnd.choice(["a", "a", "a", "b", None, f"rare{i}"]), i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place int").repartition(5)
    got = packing.pack(docs, PATH, window=512).collect()
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text, _, _ in rows:
        parts = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert {r.doc_tokens for r in parts} == {len(ids)}
    used = []
    for s in range(len(by_sequence)):
        at = 0
        for offset, length in sorted(by_sequence[s]):
            assert offset == at
            at += length
        used.append(at)
    assert set(used[:-1]) == {512} and used[-1] <= 512


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(docs, PATH).count() == 0


def test_small_sources_keep_their_targets(spark):
    docs = spark.createDataFrame([(i, "word " * 99, "large") for i in range(50)] + [(99, "word " * 9, "small")], "doc_id long, text string, source string")
    got = packing.pack(docs, PATH, targets={"large": 0.5, "small": 0.5}, window=20).collect()
    assert {r.sequence_id for r in got if r.source == "small"} == {0}
