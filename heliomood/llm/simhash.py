"""Near-duplicate documents by SimHash fingerprints, found through the binary Golay code.

Every text gets a 64-bit fingerprint from its word shingles; texts whose
fingerprints differ in few bits are near-duplicates. To find such pairs
without comparing all fingerprints, each is cut into three segments of up to
23 bits, the length of the perfect Golay code, in which every 23-bit word lies
within three bits of exactly one codeword. A segment gets the index of that
codeword as its key; a segment three bits away also gets the five codewords at
distance four. Two segments that differ in at most one bit then always share a
key. Three differing bits over three segments leave at least two segments with
at most one of them, so near-duplicates meet in a key made of two segments'
indices, and their fingerprints are then compared bit by bit.

The keys are made for distinct fingerprints, so exact copies cost nothing
here, and each bucket of a key is reduced to links that keep it connected
instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.operators.clusters import connected_components
from heliomood.session import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# The binary Golay code: its length, check bits and generator polynomial x^11+x^9+x^7+x^6+x^5+x+1.
CODE_BITS, CHECK_BITS, GENERATOR = 23, 11, 0b101011100011
# First bit and width of the fingerprint's segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
KEYS_PER_SEGMENT = 6
# Shingles hashed at a time, and members of a bucket compared at a time.
BLOCK = 65_536
FRONT = 256
SMALL_BUCKET = 24


def _shingle_hashes(words: list[bytes], width: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``width`` words, in blocks; a shorter text is one run."""
    width = min(width, len(words))
    runs = len(words) - width + 1
    for first in range(0, runs, BLOCK):
        part = words[first:first + BLOCK + width - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[:len(part) - width + 1].tolist(), ends[width - 1:].tolist())
        yield np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)


_BIT_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; a text without words has 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(words, width):
        total += len(hashes)
        by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[8 * k:8 * k + 8] += np.bincount(by_byte[:, k], minlength=256) @ _BIT_OF_BYTE
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row of ``docs``; a null text counts as empty."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "fingerprint": np.fromiter(
                (fingerprint(t, width) for t in b["text"]), np.int64, len(b))})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        of, f"id {kind}, fingerprint long")


def _syndrome(v: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial; 0 for codewords."""
    v = v.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        v = np.where(v >> bit & 1, v ^ (GENERATOR << (bit - CHECK_BITS)), v)
    return v


@cache
def _patterns() -> np.ndarray:
    """For each syndrome, the bits to flip to reach the codewords that serve as keys; unused places repeat the first."""
    flips = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        words = np.array([sum(1 << b for b in bits) for bits in combinations(range(CODE_BITS), weight)], np.int64)
        for word, s in zip(words.tolist(), _syndrome(words).tolist()):
            if weight <= 3 or len(flips[s]) and flips[s][0].bit_count() == 3:
                flips[s].append(word)
    return np.array([f + f[:1] * (KEYS_PER_SEGMENT - len(f)) for f in flips], np.int64)


@cache
def _syndrome_table() -> np.ndarray:
    return _syndrome(np.arange(1 << CODE_BITS, dtype=np.int32)).astype(np.int16)


def segment_keys(fp: np.ndarray) -> np.ndarray:
    """Codeword indices of every segment, shape (fingerprints, segments, keys); repeats fill unused places."""
    fp = fp.astype(np.int64).view(np.uint64)
    out = []
    for first, width in SEGMENTS:
        v = (fp >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        out.append((v[:, None] ^ _patterns()[_syndrome_table()[v]]) >> CHECK_BITS)
    return np.stack(out, 1)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        fp = b["fingerprint"].to_numpy()
        for i in range(0, len(fp), 8192):
            part = fp[i:i + 8192]
            keys = segment_keys(part)
            used = np.ones(keys.shape, bool)
            used[:, :, 1:] = keys[:, :, 1:] != keys[:, :, :1]
            for n, (x, y) in enumerate(combinations(range(len(SEGMENTS)), 2)):
                both = (used[:, x, :, None] & used[:, y, None, :]).reshape(len(part), -1)
                key = (n << 24 | keys[:, x, :, None] << 12 | keys[:, y, None, :]).reshape(len(part), -1)
                row, col = np.nonzero(both)
                yield pd.DataFrame({"key": key[row, col].astype(np.int32), "fingerprint": part[row]})


def _bucket_links(fp: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links between members of one bucket that connect all that ``max_bits`` connects, each member linked once."""
    fp, found = np.sort(fp).view(np.uint64), []
    while len(fp) > 1:
        root, front, fp = fp[0], fp[:1], fp[1:]
        while len(front) and len(fp):
            near = np.zeros(len(fp), bool)
            for x in front[:FRONT]:
                near |= np.bitwise_count(fp ^ x) <= max_bits
            joined, fp, front = fp[near], fp[~near], front[FRONT:]
            if len(joined):
                found.append(np.stack([np.full(len(joined), root), joined]))
                front = np.concatenate([front, joined])
    return found


def _linked(max_bits: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; a key's rows may go on in the next batch, so the last key waits for it."""
        rest_key, rest_fp = np.empty(0, np.int32), np.empty(0, np.int64)
        for b in _then_end(batches):
            last = b is None
            key = rest_key if last else np.concatenate([rest_key, b["key"].to_numpy()])
            fp = rest_fp if last else np.concatenate([rest_fp, b["fingerprint"].to_numpy()])
            cut = len(key) if last else int(np.searchsorted(key, key[-1])) if len(key) else 0
            rest_key, rest_fp, key, fp = key[cut:], fp[cut:], key[:cut], fp[:cut]
            if not len(key):
                continue
            starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            sizes = np.diff(np.append(starts, len(key)))
            found = []
            small = np.repeat(sizes <= SMALL_BUCKET, sizes)
            for step in range(1, min(SMALL_BUCKET, int(sizes.max()))):
                i = np.flatnonzero((key[:-step] == key[step:]) & small[step:])
                i = i[np.bitwise_count((fp[i] ^ fp[i + step]).view(np.uint64)) <= max_bits]
                found.append(np.stack([fp[i], fp[i + step]]).view(np.uint64))
            for k in np.flatnonzero(sizes > SMALL_BUCKET):
                found += _bucket_links(fp[starts[k]:starts[k] + sizes[k]], max_bits)
            if found:
                pairs = np.unique(np.sort(np.concatenate(found, 1).view(np.int64), axis=0), axis=1)
                yield pd.DataFrame({"a": pairs[0], "b": pairs[1]})
    return link


def _then_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between the distinct fingerprints that connect all those at most ``max_bits`` (up to 3) apart."""
    if not 0 <= max_bits <= len(SEGMENTS):
        raise ValueError(f"max_bits must be 0 to {len(SEGMENTS)}")
    keyed = distinct.select("fingerprint").mapInPandas(_keyed, "key int, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(
        _linked(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id_col, fingerprint, component_id) for every document.

    component_id is the smallest id that can be reached over links between
    fingerprints at most ``max_bits`` apart, the document's own included. Null
    and blank texts have fingerprint 0 and link like any other. Other columns
    of ``docs`` are not read, so their names cannot clash.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct_fingerprints")
    joined = connected_components(near_links(first, max_bits))
    member = first.join(joined, F.col("node") == F.col("fingerprint"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    member = stored(member.select("fingerprint", "component").join(smallest, "component")
                    .select("fingerprint", "component_id"), "fingerprint_components")
    return prints.join(member, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
