"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text, and how often over a corpus.

Both tokenizers encode a blank and the text after it. Where a token of each
ends at the same byte, the tokens before that place form a group. Every token of
a group is linked with every token of the other side in it. The ids linked in
most documents are the best translations between the two vocabularies.

Tokens' ends come from the spans that both libraries report. Spans are coarse
where a character's bytes belong to several tokens; there the lengths of the
tokens' own bytes place the ends.

No token reaches over the blank between two words, so words are aligned once
and remembered.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliomood.llm import wordwise
from heliomood.session import read_table, stored

BLANK = "▁"
# Most links sent to every task, and links of documents counted at a time.
SENT_LINKS, COUNTED_LINKS = 1 << 20, 1 << 22


class Aligned(NamedTuple):
    """Groups as text (`a1,a2|b1;a3|b2`), the links' numbers as 64-bit integers, and the tokens of each side."""

    groups: str
    links: bytes
    n_a: int
    n_b: int


def token_ends(spans: list[tuple[int, int]], tokens: list[bytes]) -> list[int]:
    """Where each token ends, in bytes, from its reported byte span and its own bytes.

    A span counts where it is not empty and the next one starts at its end or after it.
    """
    ends, last = [], 0
    for i, ((start, end), own) in enumerate(zip(spans, tokens)):
        clean = end > start and (i + 1 == len(spans) or spans[i + 1][0] >= end)
        last = end if clean else last + len(own)
        ends.append(last)
    return ends


def grouped(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int]) -> list[tuple[list[int], list[int]]]:
    """The ids between the places where tokens of both sides end."""
    shared, out, own, j = set(b_ends), [], [], 0
    for i, end in zip(a, a_ends):
        own.append(i)
        if end in shared:
            first = j
            while j < len(b) and b_ends[j] <= end:
                j += 1
            out.append((own, b[first:j]))
            own = []
    return out


def _reaches_over(piece: str) -> bool:
    """Whether a piece has a blank after its start, a line break, or a letter next to a plain sign."""
    inner = piece.lstrip(BLANK)
    return BLANK in inner or "\n" in inner or any(
        x.isalpha() != y.isalpha() and (y if x.isalpha() else x).isascii() for x, y in zip(inner, inner[1:]))


class Aligner:
    """Aligns texts under a byte-level tokenizer file (a) and a sentencepiece model (b)."""

    def __init__(self, a_path: str, b_path: str):
        self.a = wordwise.opened(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        # A byte-level vocabulary writes printable bytes as themselves and the others, in order, as the signs from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        self.a_bytes = {i: bytes(map(byte.get, token)) if all(c in byte for c in token) else token.encode()
                        for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.b_size = len(pieces)
        own = [p for i, p in enumerate(pieces) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        apart = not any(map(_reaches_over, own))
        # Where pieces reach over blanks or join letters with other signs, texts are encoded whole.
        self.words = wordwise.spaced_words if apart else lambda text: [text]
        self.known = wordwise.Remembered(
            wordwise.safe_parts(before=" ") if apart else lambda word: [" " + word], self._parts, self._joined)

    def _parts(self, parts: list[str]) -> list[Aligned | None]:
        return [self._aligned(p, e) for p, e in zip(parts, self.a.encode_batch(parts, add_special_tokens=False))]

    def _aligned(self, part: str, encoding) -> Aligned | None:
        """The alignment of one part, or None if the tokens of a side don't spell it."""
        data, a = part.encode(), encoding.ids
        # The model puts a blank before every text that isn't empty. Behind a line break, which is a token of its own, it doesn't.
        first, text, shift = (0, part[1:], 1) if part.startswith(" ") and len(part) > 1 else (2, "\n" + part, -1)
        pieces = self.b.encode(text, return_type="proto").pieces[first:]
        b = [p.id for p in pieces]
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(b_bytes) != data or b"".join(a_bytes) != data:
            return None
        if part.isascii():
            a_ends, b_ends = [end for _, end in encoding.offsets], [p.end + shift for p in pieces]
        else:
            places = [0, *accumulate(len(c.encode()) for c in part)]
            a_ends = token_ends([(places[s], places[e]) for s, e in encoding.offsets], a_bytes)
            b_ends = token_ends([(p.begin + shift, p.end + shift) for p in pieces], b_bytes)
        groups = grouped(a, a_ends, b, b_ends)
        links = array("q", [i * self.b_size + j for x, y in groups for i in x for j in y])
        return Aligned(";".join([",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups]), links.tobytes(), len(a), len(b))

    @staticmethod
    def _joined(parts: list[Aligned | None]) -> Aligned | None:
        if None in parts:
            return None
        groups, links, n_a, n_b = zip(*parts)
        return Aligned(";".join(groups), b"".join(links), sum(n_a), sum(n_b))

    def aligned(self, texts: list[str | None]) -> list[Aligned | None]:
        """The alignment of a blank and each text; None for null and empty texts and for those that a side's tokens don't spell."""
        words = []
        for text in texts:
            first, *rest = self.words(" " + text) if text else (None,)
            # Every word is remembered without the blank before it.
            words.append([] if first is None else rest if first == "" else [first[1:], *rest])
        get = self.known.known(words).__getitem__
        found = [[*map(get, w)] for w in words]
        return [self._joined(f) if f else None for f in found]


@cache
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def align(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text.

    Returns id, place (a number of its own for each row, once stored), n_a, n_b and n_links (tokens and links), groups (`a1,a2|b1;a3|b2`
    in the text's order) and the different links with how often each occurs:
    links (rising numbers, each less the one before it) and times, both unsigned
    32- or 64-bit integers. A link's number is its a id times the size of b's
    vocabulary, plus its b id. Texts that are null, empty or not spelled by the tokens of both sides have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        kind = link_type(aligner)
        for b in batches:
            for at in range(0, len(b), 256):
                some = b.slice(at, 256)
                rows = []
                for found in aligner.aligned(some.column("text").to_pylist()):
                    groups, links, n_a, n_b = found or ("", b"", 0, 0)
                    links, times = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                    rows.append((n_a, n_b, int(times.sum()), groups, np.diff(links, prepend=0).astype(kind).tobytes(), times.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), some.column("place"), *map(pa.array, zip(*rows))], ["id", "place", "n_a", "n_b", "n_links", "groups", "links", "times"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("place"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, place long, n_a long, n_b long, n_links long, groups string, links binary, times binary")


def link_type(aligner: Aligner) -> str:
    return "<u4" if len(aligner.a_bytes) * aligner.b_size < 1 << 32 else "<u8"


def link_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(a, b, link, n, best): in how many rows each pair of ids is linked, and whether no other pair with that a id is in more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, held, size = link_type(_aligner(a_path, b_path)), [], 0

        def counted() -> pa.RecordBatch:
            links, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"link": links, "n": n})

        for b in batches:
            for links in b.column("links"):
                held.append(np.cumsum(np.frombuffer(links.as_buffer(), kind), dtype=np.int64))
                size += len(held[-1])
                if size >= COUNTED_LINKS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    size = F.lit(_aligner(a_path, b_path).b_size)
    a, b = F.floor(F.col("link") / size), F.pmod("link", size)
    counts = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy("a"))
    return counts.select(a.alias("a"), b.alias("b"), "link", "n").withColumn("best", F.col("n") == most)


def _frequent(counts: DataFrame) -> pa.Table:
    """The links found in most rows, as many levels of frequency as fit into SENT_LINKS, sorted."""
    level = F.floor(F.log2("n") * 8)
    least, room = None, SENT_LINKS
    for r in counts.groupBy(level.alias("level")).agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("links")).orderBy(F.desc("level")).collect():
        room -= r.links
        if room < 0:
            break
        least = r.least
    return counts.where(F.col("n") >= least if least else F.lit(False)).select("link", "n", "best").toArrow().sort_by("link")


def rated(aligned: DataFrame, counts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Add n_best (links that are their a id's best) and count_sum (the counts of all links) to stored alignments.

    Most links are looked up in a table of bounded size that every task holds; the rare others are joined.
    """
    table = _frequent(counts)
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("link", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, (known, n, best) = link_type(_aligner(a_path, b_path)), sent.value
        for b in filter(len, batches):
            rows = []
            for links, times in zip(b.column("links"), b.column("times")):
                links = np.cumsum(np.frombuffer(links.as_buffer(), kind), dtype=np.int64)
                times = np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
                at = np.minimum(np.searchsorted(known, links), len(known) - 1) if len(known) else np.zeros(len(links), np.int64)
                found = known[at] == links if len(known) else np.zeros(len(links), bool)
                at, own = at[found], times[found]
                rows.append((int(own[best[at]].sum()), int(own @ n[at]), links[~found], times[~found]))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [b.column("place"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["place", "n_best", "count_sum", "others", "times"])

    first = stored(aligned.select("place", "links", "times").mapInArrow(
        look_up, "place long, n_best long, count_sum long, others array<long>, times array<long>"), "rated_links", compression="zstd")
    rest = first.where(F.size("others") > 0).select("place", F.explode(F.arrays_zip("others", "times")).alias("x")).select(
        "place", F.col("x.others").alias("link"), F.col("x.times").alias("times")).join(counts.select("link", "n", "best"), "link")
    rest = rest.select("place", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    sums = first.select("place", "n_best", "count_sum").unionByName(rest).groupBy("place").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "place").drop("place")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens under two vocabularies: groups, links and how usual the links are in the corpus."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align(read_table(spark, tables_dir, "documents"), a, b)
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"), F.lit(""))) + 1)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = stored(found.withColumns({"n_groups": n_groups.cast("long"), "groups_sha256": digest}).drop("groups"), "alignments", compression="zstd")
    counts = stored(link_counts(found, a, b), "link_counts")
    return rated(found, counts, a, b).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
