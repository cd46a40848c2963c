"""Packing of documents into training sequences with a controlled mixture of sources.

The documents of each source form a queue of tokens. Deficit round-robin fills
every sequence (window) from all queues: each queue earns tokens in proportion
to its target share, sends the whole tokens it has earned, and carries what it
was sent too little or too much to the next window. Documents are cut where a
window's part of their queue ends.

Shares are whole tokens per cycle of windows, so after a cycle every deficit is
zero and the schedule repeats. One cycle is worked out on the driver from the
queues' total lengths; any window anywhere then follows from its number, and
each document from its place in its queue. The places come from token counts
per task and source, so no text and no tokens are shuffled, and deficits carry
over partitions exactly as they would in a single pass.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliomood.llm import wordwise
from heliomood.session import read_table, stored

WINDOW = 4096
END_ID = 2
# Windows after which all deficits are settled.
CYCLE = 256
REST = "\0rest"


@cache
def _encoder(path: str) -> wordwise.Remembered:
    tokenizer = wordwise.opened(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return wordwise.Remembered(wordwise.safe_parts(special), wordwise.byte_level_encoder(tokenizer, lower=True), b"".join)


def encoded(texts: list[str], tokenizer_path: str, end_id: int) -> list[bytes]:
    """Token ids of each text and the end id, as little-endian unsigned 32-bit numbers.

    For tokenizers that drop case and white space, so that words between blanks
    or line breaks can be encoded one by one.
    """
    words = [t.replace("\n", " ").split(" ") for t in texts]
    known, end = _encoder(tokenizer_path).known(words), wordwise.id_bytes([end_id])
    return [b"".join(map(known.__getitem__, w)) + end for w in words]


def tokenized(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, source_col: str,
              end_id: int = END_ID) -> DataFrame:
    """(part, id, source, before, tokens, ids): ``before`` counts the tokens of the same source earlier in this part."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), {}
        for b in batches:
            for first in range(0, len(b), 512):
                some = b.iloc[first:first + 512]
                ids = encoded(some["text"].tolist(), tokenizer_path, end_id)
                before = []
                for source, i in zip(some["source"], ids):
                    before.append(seen.get(source, 0))
                    seen[source] = before[-1] + len(i) // 4
                yield pd.DataFrame({"part": part, "id": some["id"], "source": some["source"], "before": before,
                                    "tokens": [len(i) // 4 for i in ids], "ids": ids})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source")).mapInPandas(
        encode, f"part int, id {kind}, source string, before long, tokens long, ids binary")


@dataclass
class Phase:
    """Cycles with the same token quota per queue; arrays have a column per queue."""

    first_window: int
    windows: int
    cycles: int
    start: np.ndarray
    quota: np.ndarray
    sent: np.ndarray
    offset: np.ndarray


def _quotas(room: int, shares: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Whole tokens per queue that add up to ``room``, near ``shares`` and at most ``left``."""
    quota = np.zeros(len(left), np.int64)
    while (missing := room - int(quota.sum())) > 0:
        open_ = quota < left
        part = np.where(open_, shares, 0.0)
        part = part / part.sum() if part.sum() > 0 else open_ / open_.sum()
        more = np.minimum(np.floor(part * missing).astype(np.int64), left - quota)
        if not more.any():
            best = np.argsort(-np.where(open_, part, -1.0), kind="stable")[:min(missing, int(open_.sum()))]
            more[best] = 1
        quota += more
    return quota


def _cycle(quota: np.ndarray, windows: int, size: int) -> np.ndarray:
    """Tokens per window and queue by deficit round-robin; queue q gets quota[q] in all, window w gets ``size``."""
    sent, total, credit = np.zeros((windows, len(quota)), np.int64), np.zeros_like(quota), np.zeros_like(quota)
    for w in range(windows - 1):
        credit += quota
        free = size
        earned = np.clip(credit // windows, 0, quota - total)
        earned = np.clip(size - (np.cumsum(earned) - earned), 0, earned)
        free -= int(earned.sum())
        while free:
            able = np.flatnonzero(total + earned < quota)
            owed = (credit - windows * earned)[able]
            chosen = able[np.argsort(-owed, kind="stable")[:free]]
            earned[chosen] += 1
            free -= len(chosen)
        sent[w] = earned
        total += earned
        credit -= windows * earned
    sent[-1] = quota - total
    return sent


def schedule(lengths: list[int], targets: list[float] | None = None, window: int = WINDOW,
             cycle: int = CYCLE) -> list[Phase]:
    """Plan which tokens of each queue go to which window.

    ``targets`` are the wanted shares; by default each queue's share of all
    tokens, so that all queues last to the end. A queue that runs out leaves its
    part to the others in a new phase. Only the last window may be short.
    """
    left, phases, at = np.array(lengths, np.int64), [], 0
    shares = np.array(targets if targets is not None else lengths, float)
    start = np.zeros_like(left)
    while left.sum():
        total = int(left.sum())
        windows = min(cycle, total // window) or 1
        size = min(window, total)
        wanted = (left > 0) & (shares > 0)
        if targets is not None and wanted.any():
            # A cycle no longer than every queue can keep up its share of each window.
            enough = left[wanted] / (shares[wanted] / shares[wanted].sum() * size)
            windows = max(1, min(windows, int(enough.min())))
        quota = _quotas(windows * size, shares, left)
        cycles = int(min(left[quota > 0] // quota[quota > 0]))
        sent = _cycle(quota, windows, size)
        phases.append(Phase(at, windows, cycles, start.copy(), quota,
                            np.concatenate([np.zeros((1, len(quota)), np.int64), sent.cumsum(0)]),
                            sent.cumsum(1) - sent))
        start += quota * cycles
        left -= quota * cycles
        at += windows * cycles
    return phases


def pieces(phases: list[Phase], queue: int, place: int, tokens: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, length, window, offset) of the pieces of a document that begins at ``place`` in its queue."""
    used = [p for p in phases if p.quota[queue]]
    done = 0
    while done < tokens:
        at = place + done
        phase = next(p for p in reversed(used) if p.start[queue] <= at)
        turn, rest = divmod(at - int(phase.start[queue]), int(phase.quota[queue]))
        sent = phase.sent[:, queue]
        w = int(np.searchsorted(sent, rest, "right")) - 1
        length = min(tokens - done, int(sent[w + 1]) - rest)
        yield done, length, phase.first_window + turn * phase.windows + w, int(phase.offset[w, queue]) + rest - int(sent[w])
        done += length


def pack(docs: DataFrame, tokenizer_path: str, targets: dict[str, float] | None = None, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source", end_id: int = END_ID, window: int = WINDOW) -> DataFrame:
    """Pack all documents; returns one row per piece of a document.

    Columns: id_col, start and length (in tokens of the document), ids_crc32 (of
    the piece's ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id, offset (in the sequence), source and ids (binary). Null texts
    count as empty and consist of the end id alone; null sources share a queue
    with empty ones. Every source in ``targets`` has its own queue. Others with less than one token in a
    window's worth share one, so there are at most ``window`` + 1 queues beside the targets'. Sources missing from
    ``targets`` are served once the others have run out.
    """
    tokens = stored(tokenized(docs, tokenizer_path, id_col, text_col, source_col, end_id), "token_ids",
                    compression="zstd")
    blocks = stored(tokens.groupBy("part", "source").agg(F.sum("tokens").alias("size")), "token_blocks")
    total = blocks.agg(F.sum("size")).first()[0] or 0
    large = blocks.groupBy("source").agg(F.sum("size").alias("size")).where(
        (F.col("size") * window >= total) | F.col("source").isin(list(targets or []))).collect()
    sizes = {r.source: r["size"] for r in sorted(large)}
    names = [*sizes, REST]
    phases = schedule([*sizes.values(), total - sum(sizes.values())],
                      targets and [targets.get(n, 0.0) for n in names], window)

    queue = F.when(F.col("source").isin(list(sizes)), F.col("source")).otherwise(REST) if sizes else F.lit(REST)
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("queue", queue)
    parts = blocks.groupBy("queue", "part").agg(F.sum("size").alias("size")).select(
        "queue", "part", before(Window.partitionBy("queue").orderBy("part")).alias("part_start"))
    places = blocks.withColumn("in_part", before(Window.partitionBy("queue", "part").orderBy("source"))).join(
        parts, ["queue", "part"]).select("part", "source", "queue", (F.col("part_start") + F.col("in_part")).alias("place"))
    number = {n: i for i, n in enumerate(names)}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for r in b.itertuples(index=False):
                for start, length, sequence, offset in pieces(phases, number[r.queue], r.place + r.before, r.tokens):
                    ids = r.ids[4 * start:4 * (start + length)]
                    rows.append((r.id, start, length, zlib.crc32(ids), r.tokens, sequence, offset, r.source, ids))
            yield pd.DataFrame(rows, columns=["id", *columns])

    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "ids"]
    kind = docs.schema[id_col].dataType.simpleString()
    longs = " long, ".join(columns[:-2])
    return tokens.join(places, ["part", "source"]).select("id", "queue", "place", "before", "tokens", "source", "ids").mapInPandas(
        cut, f"id {kind}, {longs} long, source string, ids binary").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences that each mix the sources as the corpus does."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), path).drop("ids", "source")
