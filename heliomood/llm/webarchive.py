"""Web archives in ZIP packages: written from a table of pages, read back by byte ranges.

A package is a ZIP file whose members are stored without compression: one WARC
file, in which every record is a gzip member of its own, and an index of its
records. As nothing is compressed around the records, each can be read from the
package by offset and length. The reader parses the end of the ZIP file, its
ZIP64 records and its central directory, finds the archive and its index, and
then reads only ranges of records, never a whole package.

Pages with equal content are stored once: one capture keeps the content, the
others become revisit records that refer to it.

Packages are reached through ``pyarrow.fs`` on every executor, so their folder
must be one that all executors see (a shared mount, HDFS or an object store).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.session import read_table, scratch_path, stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# Size at which a package is closed; most bytes and records read at a time.
PACKAGE_BYTES = 16 << 20
RANGE_BYTES = 4 << 20
RANGE_RECORDS = 256
RECORD_URN = "urn:page:"
# Signatures and layouts of the ZIP structures that are read (little-endian).
END, END64_LOCATOR, END64 = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06"
END_FIELDS, END64_FIELDS = struct.Struct("<4s4H2LH"), struct.Struct("<4sQ2H2L4Q")
ENTRY_FIELDS, LOCAL_FIELDS = struct.Struct("<4s6H3L5H2L"), struct.Struct("<4s5H3L2H")
MAX_COMMENT = 65_535
IN_ZIP64, IN_ZIP64_COUNT, ZIP64_EXTRA, NOT_COMPRESSED = 0xFFFFFFFF, 0xFFFF, 1, 0


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _record(page_id: str, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None,
            date: str) -> bytes:
    """One WARC record as a gzip member."""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
              "WARC-Record-ID": f"<{RECORD_URN}{page_id}>", "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Payload-Length": size, "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = "".join(url.split())
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<{RECORD_URN}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _package(folder: str, records: list[bytes], ids: list[str]) -> dict:
    """Write one package under a name of its own, so that a repeated task never touches a finished one."""
    offset, lines = 0, []
    for page_id, record in zip(ids, records):
        lines.append(json.dumps({"id": page_id, "offset": offset, "length": len(record)}))
        offset += len(record)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_STORED) as z:
        with z.open(ARCHIVE, "w", force_zip64=True) as member:
            for record in records:
                member.write(record)
        z.writestr(INDEX, "\n".join(lines))
    path = f"{folder}/{uuid.uuid4().hex}.zip"
    system, name = _located(path)
    with system.open_output_stream(name) as out:
        out.write(held.getbuffer())
    return {"path": path, "records": len(records)}


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record per page into packages in ``folder``; returns (path, records) of the finished packages.

    Of pages with equal content of at least ``min_bytes`` bytes the one with
    the largest id keeps it. Null content counts as empty. A page with a null id
    gets a record too, which names no page. Ids should be unique: rows that
    repeat the largest id all keep the content. Packages that a lost
    task left unfinished are not in the returned table.
    """
    p = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                     F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b"")).alias("payload"))
    p = p.withColumn("sha1", F.sha1("payload"))
    copies = stored(p.where(F.length("payload") >= min_bytes).groupBy("sha1").agg(
        F.max("id").alias("keeper"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "page_copies")
    refers = F.when(~F.col("keeper").eqNullSafe(F.col("id")), F.col("keeper"))
    p = p.join(copies, "sha1", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "sha1", F.length("payload").cast("long").alias("size"),
        refers.cast("string").alias("refers_to"),
        F.when(refers.isNull(), F.col("payload")).alias("payload"))
    system, name = _located(folder)
    system.create_dir(name)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, ids, size = [], [], 0
        for b in batches:
            for r in b.itertuples(index=False):
                keeper = r.refers_to or None
                digest = base64.b32encode(bytes.fromhex(r.sha1)).decode()
                records.append(_record(r.id, r.url, r.payload or b"", digest, r.size, keeper, date))
                ids.append(r.id)
                size += len(records[-1])
                if size >= PACKAGE_BYTES:
                    yield pd.DataFrame([_package(folder, records, ids)])
                    records, ids, size = [], [], 0
        if records:
            yield pd.DataFrame([_package(folder, records, ids)])

    return stored(p.mapInPandas(write, "path string, records long"), "packages")


def _at(source, offset: int, length: int) -> bytes:
    source.seek(offset)
    return source.read(length)


def members(source) -> dict[str, tuple[int, int]]:
    """Name -> (offset of its first byte, length) of the uncompressed members of an open ZIP file."""
    size = source.size()
    tail_start = max(0, size - END_FIELDS.size - MAX_COMMENT)
    tail = _at(source, tail_start, size - tail_start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("no end of a ZIP directory found")
    _, _, _, _, count, length, start, _ = END_FIELDS.unpack_from(tail, at)
    locator = tail_start + at - 20
    if IN_ZIP64 in (length, start) or count == IN_ZIP64_COUNT:
        sign, _, end64, _ = struct.unpack("<4sLQL", _at(source, locator, 20))
        fields = END64_FIELDS.unpack(_at(source, end64, END64_FIELDS.size))
        if sign != END64_LOCATOR or fields[0] != END64:
            raise ValueError("broken ZIP64 directory")
        length, start = fields[8], fields[9]
    directory, found, pos = _at(source, start, length), {}, 0
    while pos < len(directory):
        entry = ENTRY_FIELDS.unpack_from(directory, pos)
        method, packed, full, name_size, extra_size, note_size, offset = *(entry[i] for i in (4, 8, 9, 10, 11, 12)), entry[16]
        pos += ENTRY_FIELDS.size
        name = directory[pos:pos + name_size].decode()
        extra = directory[pos + name_size:pos + name_size + extra_size]
        pos += name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == ZIP64_EXTRA:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if x == IN_ZIP64 else x for x in (full, packed, offset))
            extra = extra[4 + n:]
        if method == NOT_COMPRESSED:
            local = LOCAL_FIELDS.unpack(_at(source, offset, LOCAL_FIELDS.size))
            found[name] = (offset + LOCAL_FIELDS.size + local[9] + local[10], packed)
    return found


def record_ranges(packages: DataFrame) -> DataFrame:
    """(path, offset, lengths): runs of neighbouring records in the packages listed in the column path."""
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path in b["path"]:
                system, name = _located(path)
                with system.open_input_file(name) as source:
                    held = members(source)
                    lines = _at(source, *held[INDEX]).splitlines()
                start, lengths, rows = held[ARCHIVE][0], [], []
                for line in lines:
                    lengths.append(json.loads(line)["length"])
                    if len(lengths) >= RANGE_RECORDS or sum(lengths) >= RANGE_BYTES:
                        rows.append((path, start, lengths))
                        start, lengths = start + sum(lengths), []
                if lengths:
                    rows.append((path, start, lengths))
                yield pd.DataFrame(rows, columns=["path", "offset", "lengths"])

    return packages.select("path").mapInPandas(ranges, "path string, offset long, lengths array<long>")


def _parsed(record: bytes) -> dict:
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]

    def number(urn: str | None) -> int | None:
        page = (urn or "").strip("<>").removeprefix(RECORD_URN)
        return int(page) if page else None

    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else block.partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {"page_id": number(fields["WARC-Record-ID"]), "payload_bytes": int(fields["WARC-Payload-Length"]),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number(fields.get("WARC-Refers-To")), "url": fields.get("WARC-Target-URI"),
            "intact": revisit or base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest,
            "payload": payload}


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the packages listed in the column path.

    payload_bytes and payload_digest describe the page's full content, also for
    revisits, whose payload is null; intact is false where content and digest differ.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                system, name = _located(r.path)
                with system.open_input_file(name) as source:
                    data = _at(source, r.offset, int(sum(r.lengths)))
                rows, pos = [], 0
                for n in r.lengths:
                    rows.append(_parsed(data[pos:pos + n]))
                    pos += n
                out = pd.DataFrame(rows)
                for name in ("page_id", "refers_to"):
                    out[name] = pd.array([r[name] for r in rows], "Int64")
                yield out

    ranges = record_ranges(packages)
    return ranges.repartition(packages.sparkSession.sparkContext.defaultParallelism * 4).mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "url string, intact boolean, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in packages below the checkpoint root and describe the records read back from them."""
    packages = write_packages(read_table(spark, tables_dir, "pages"), scratch_path(spark, "web_archive"))
    return read_packages(packages).drop("payload", "url")
