import random

import numpy as np
import xxhash

from heliomood.llm import simhash


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    rnd = random.Random(1)
    texts = [None, "", " \n\t", "One", "One two", "É É é A\x0bb\x1cc  D", "a " * 500]
    texts += [" ".join(rnd.choice("alpha Beta gamma DELTA eps".split()) for _ in range(n)) for n in (3, 4, 50, 400)]
    for t in texts:
        assert simhash.fingerprint(t) & (1 << 64) - 1 == _plain_fingerprint(t)


def test_segments_one_bit_apart_share_a_key():
    rng = np.random.default_rng(2)
    fp = rng.integers(-2**63, 2**63 - 1, 4000)
    keys = simhash.segment_keys(fp)
    for bit in range(64):
        other = simhash.segment_keys(fp ^ np.uint64(1 << bit).view(np.int64))
        shared = (keys[:, :, :, None] == other[:, :, None, :]).any((2, 3))
        assert shared.all()


def _components(fps, max_bits):
    left, out = set(fps), {}
    while left:
        todo = [left.pop()]
        group = set(todo)
        while todo:
            x = todo.pop()
            near = {y for y in left if (x ^ y).bit_count() <= max_bits}
            left -= near
            group |= near
            todo += near
        out |= dict.fromkeys(group, frozenset(group))
    return out


def test_links_connect_all_close_fingerprints(spark):
    rnd = random.Random(5)
    fps = [rnd.getrandbits(64) for _ in range(300)]
    for centre in fps[:20]:
        fps += [centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5))) for _ in range(12)]
    hub = rnd.getrandbits(64)
    fps += [hub ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)]
    fps = sorted({x - (1 << 64) if x >> 63 else x for x in fps})
    links = simhash.near_links(spark.createDataFrame([(x,) for x in fps], "fingerprint long")).collect()
    unsigned = {x: x & (1 << 64) - 1 for x in fps}
    want = _components(unsigned.values(), 3)
    root = {x: x for x in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert (unsigned[a] ^ unsigned[b]).bit_count() <= 3 or want[unsigned[a]] is want[unsigned[b]]
        root[find(a)] = find(b)
    for x in fps:
        assert {y for y in fps if find(y) == find(x)} == {y for y in fps if unsigned[y] in want[unsigned[x]]}


def test_components_of_documents(spark):
    # Made-up texts: copies, blank texts, and extra columns whose names the operator uses itself.
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(9, long, 1), (4, long, 2), (7, long.upper(), 3), (5, None, 4), (3, " ", 5), (8, "quite other words here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == {9: 4, 4: 4, 7: 4, 5: 3, 3: 3, 8: 8}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
