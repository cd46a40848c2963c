"""Compact files of token ids, packed by a Huffman code that the whole corpus shares.

Ids are counted over all documents, and frequent ones get short codes. No code
is longer than a fixed number of bits, so that one table lookup decodes an id.
Codes are canonical: their lengths alone define them.

A file holds the ids of neighbouring documents as one stream of bits. The bit
offset of every ``BLOCK``-th id is kept beside it. Blocks decode independently
of each other, so a reader fetches only the bytes of the documents it wants and
decodes many blocks at a time.

Layout, little-endian: ``MAGIC``, the sizes in bytes of the next three sections
and the number of ids (unsigned 64-bit each); code lengths (a byte per id,
zlib); documents (an Arrow stream of id and tokens); bit offsets (unsigned
64-bit); then the bits as big-endian 32-bit words.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliomood.llm import wordwise
from heliomood.session import read_table, scratch_path, stored

MAGIC, SECTIONS = b"TOKENS01", struct.Struct("<8s4Q")
END_ID = 2
# Ids from one bit offset to the next; ids packed or unpacked at a time; ids after which a file is closed.
BLOCK = 256
SEGMENT = BLOCK << 12
FILE_IDS = SEGMENT * 32
LONGEST_CODE = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits per id of the shortest code without codes over ``longest`` bits; 0 for ids that never occur.

    Pairs up the lightest items ``longest`` times (package-merge). ``longest`` grows if there are too many ids for it.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    weights = counts[used].astype(np.int64)
    items, levels = weights, []
    for _ in range(longest - 1):
        even = items[:len(items) // 2 * 2]
        merged = np.concatenate([weights, even[::2] + even[1::2]])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        items = merged[order]
    taken = 2 * len(used) - 2
    for single in reversed(levels):
        own = int(single[:taken].sum())
        lengths[used[:own]] += 1
        taken = 2 * (taken - own)
    lengths[used[:taken]] += 1
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.bits = lengths.astype(np.int64), int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        room = 1 << (self.bits - self.lengths[order])
        self.first = np.zeros(len(lengths), np.uint64)
        self.first[order] = np.cumsum(room) - room
        # Every pattern of ``bits`` bits, with the id that it begins with.
        self.table = np.zeros(1 << self.bits, np.int64)
        self.table[:room.sum()] = np.repeat(order, room)

    def packed(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits in whole 32-bit words, and the bit offset of every block."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        at = ends - sizes
        code = (self.first[ids] << np.uint64(64 - self.bits)) >> (at & 31).astype(np.uint64)
        words, place = (int(ends[-1]) + 31) // 32, at >> 5
        # Codes share words but no bits, so that sums join them.
        out = np.bincount(place, code >> np.uint64(32), words + 1) + np.bincount(place + 1, code & np.uint64(0xFFFFFFFF), words + 1)
        return out[:words].astype(">u4").tobytes(), at[::BLOCK]

    def unpacked(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """The ids of all blocks that begin at the given bit offsets, BLOCK of each, side by side."""
        words = np.concatenate([np.frombuffer(data, ">u4").astype(np.uint64), np.zeros(BLOCK * self.bits // 32 + 3, np.uint64)])
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at, out = offsets.astype(np.int64), np.empty((BLOCK, len(offsets)), np.int64)
        for row in out:
            shift = (64 - self.bits - (at & 31)).astype(np.uint64)
            row[:] = self.table[(pairs[at >> 5] >> shift) & np.uint64(len(self.table) - 1)]
            at += self.lengths[row]
        return out.T.ravel()


class _Writer:
    """Collects documents and writes them as one file."""

    def __init__(self, code: Code):
        self.code, self.waiting, self.held, self.total = code, [], 0, 0
        self.bits, self.size, self.offsets, self.docs = [], 0, [], []

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.docs.append((doc, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= SEGMENT:
            self._pack(self.held // BLOCK * BLOCK)

    def _pack(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for first in range(0, count, SEGMENT):
            data, offsets = self.code.packed(ids[first:min(first + SEGMENT, count)])
            self.offsets.append(offsets + 8 * self.size)
            self.bits.append(data)
            self.size += len(data)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def write(self, folder: str, kind: pa.DataType) -> str:
        """Write the file under a name of its own, so that a repeated task never touches a finished one."""
        if self.held:
            self._pack(self.held)
        table = pa.table({"id": pa.array([d for d, _ in self.docs], kind), "tokens": pa.array([n for _, n in self.docs], pa.int64())})
        held = io.BytesIO()
        with pa.ipc.new_stream(held, table.schema) as stream:
            stream.write_table(table)
        parts = [zlib.compress(self.code.lengths.astype(np.uint8).tobytes()), held.getvalue(),
                 np.concatenate(self.offsets).astype("<u8").tobytes()]
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        system, name = located(path)
        with system.open_output_stream(name) as out:
            for part in (SECTIONS.pack(MAGIC, *map(len, parts), self.total), *parts, *self.bits):
                out.write(part)
        return path


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file that all executors see."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class TokenFile:
    """An open file of ids; reads only what it is asked for."""

    def __init__(self, path: str):
        system, name = located(path)
        self.source = system.open_input_file(name)
        magic, *sizes, self.total = SECTIONS.unpack(self._at(0, SECTIONS.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of token ids")
        starts = SECTIONS.size + np.cumsum([0, *sizes])
        lengths, docs, offsets = (self._at(int(a), n) for a, n in zip(starts, sizes))
        self.code, self.bits_at = _code(zlib.decompress(lengths)), int(starts[-1])
        self.docs = pa.ipc.open_stream(docs).read_all()
        self.offsets = np.frombuffer(offsets, "<u8").astype(np.int64)

    def _at(self, start: int, size: int | None = None) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``, from the bytes of their blocks alone."""
        if start >= end:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        word = int(self.offsets[first]) // 32
        size = None if last >= len(self.offsets) else 4 * (int(self.offsets[last]) // 32 + 1 - word)
        found = self.code.unpacked(self._at(self.bits_at + 4 * word, size), self.offsets[first:last] - 32 * word)
        return found[start - first * BLOCK:end - first * BLOCK].astype("<u4")


@cache
def _code(lengths: bytes) -> Code:
    return Code(np.frombuffer(lengths, np.uint8))


def write_token_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write the documents (id, ids) in ascending order of id into files in ``folder``.

    ids are little-endian unsigned 32-bit numbers, compressed by zstandard. Null ids come first, rows
    with equal ids stay apart. Returns (path, first, tokens) of the finished
    files, ``first`` being the number of ids in all files before it.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, restored = np.zeros(0, np.int64), zstandard.ZstdDecompressor().decompress
        for b in batches:
            for at in range(0, len(b), 512):
                found = np.bincount(np.frombuffer(b"".join(map(restored, b["ids"].iloc[at:at + 512])), "<u4"), minlength=len(seen))
                found[:len(seen)] += seen
                seen = found
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"token": used, "n": seen[used]})

    counts = tokens.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    by_id = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 0, np.int64)
    by_id[counts["token"]] = counts["n"]
    lengths = code_lengths(by_id).tobytes()
    kind = pa.string() if tokens.schema["id"].dataType.typeName() == "string" else pa.int64()
    system, name = located(folder)
    system.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored = zstandard.ZstdDecompressor().decompress
        part, written, file = TaskContext.get().partitionId(), [], _Writer(_code(lengths))
        for b in batches:
            for doc, ids in zip(b.column("id").to_pylist(), b.column("ids")):
                file.add(doc, np.frombuffer(restored(ids.as_buffer()), "<u4"))
                if file.total >= FILE_IDS:
                    written.append({"part": part, "number": len(written), "path": file.write(folder, kind), "tokens": file.total})
                    file = _Writer(_code(lengths))
        if file.docs:
            written.append({"part": part, "number": len(written), "path": file.write(folder, kind), "tokens": file.total})
        if written:
            yield pa.RecordBatch.from_pylist(written)

    # The row's place keeps repeated ids from piling up in one task.
    ordered = tokens.select("id", F.monotonically_increasing_id().alias("place"), "ids")
    ordered = ordered.repartitionByRange("id", "place").sortWithinPartitions("id", "place")
    files = stored(ordered.mapInArrow(write, "part long, number long, path string, tokens long"), "token_files")
    before = F.sum("tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("path", F.coalesce(before, F.lit(0)).alias("first"), "tokens")


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """(id, start, n_tokens, ids) of every document in the files listed by (path, first)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                file = TokenFile(row["path"])
                sizes = file.docs["tokens"].to_numpy()
                starts, at = np.cumsum(sizes) - sizes, 0
                while at < len(sizes):
                    last = max(at + 1, int(np.searchsorted(starts + sizes, starts[at] + SEGMENT, "right")))
                    data = file.ids(int(starts[at]), int(starts[last - 1] + sizes[last - 1])).tobytes()
                    cuts = 4 * (starts[at:last] - starts[at])
                    yield pa.RecordBatch.from_pydict({
                        "id": file.docs["id"].slice(at, last - at).combine_chunks(), "start": row["first"] + starts[at:last],
                        "n_tokens": sizes[at:last], "ids": pa.array([data[a:z] for a, z in zip(cuts, cuts + 4 * sizes[at:last])], pa.binary())})
                    at = last

    spread = files.select("path", "first").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary")


@cache
def _encoders(path: str) -> tuple[wordwise.Remembered, wordwise.Remembered]:
    """Ids of words at the start of a text, and of words after a blank, which belongs to them."""
    tokenizer = wordwise.opened(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    encode = wordwise.byte_level_encoder(tokenizer)
    return tuple(wordwise.Remembered(wordwise.safe_parts(special, before), encode, b"".join) for before in ("", " "))


def encoded(texts: list[str], tokenizer_path: str, end_id: int = END_ID) -> list[bytes]:
    """Ids of each text and the end id, as little-endian unsigned 32-bit numbers.

    For tokenizers with a byte-level vocabulary in which a word includes the blank before it.
    """
    words = [wordwise.spaced_words(t) for t in texts]
    firsts = [[w.pop(0)] for w in words]
    first, later = (e.known(w) for e, w in zip(_encoders(tokenizer_path), (firsts, words)))
    end = wordwise.id_bytes([end_id])
    return [first[f] + b"".join(map(later.__getitem__, w)) + end for (f,), w in zip(firsts, words)]


def tokenized(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """(id, ids compressed by zstandard) of every document; null texts count as empty and consist of the end id alone."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressed = zstandard.ZstdCompressor(level=1).compress
        for b in batches:
            for at in range(0, len(b), 512):
                some = b.slice(at, 512)
                ids = [*map(compressed, encoded(some.column("text").to_pylist(), tokenizer_path, end_id))]
                yield pa.RecordBatch.from_pydict({"id": some.column("id"), "ids": pa.array(ids, pa.binary())})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        encode, f"id {kind}, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files below the checkpoint root and describe what is read back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = stored(tokenized(read_table(spark, tables_dir, "documents"), path), "document_tokens", compression="none")
    files = write_token_files(tokens, scratch_path(spark, "token_files"))
    return read_token_files(files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
