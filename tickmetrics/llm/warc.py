"""Web archives: writing pages as WARC records, and reading the records back in parallel.

A reader that starts inside an archive can't tell a record from a payload that
holds the same opening line. So tasks take every such line as a candidate and
emit where its record would end. Following these successors from the start of
the file, by pointer jumping over the places where chains leave a task's block,
keeps the real records and drops what merely looks like one.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmetrics.llm.tables import saved
from tickmetrics.session import run_dir
from tickmetrics.sources.tables import read_table

OPENING = b"WARC/1.0\r\n"
#: Cuts archives into segments. It starts with the line feed that ends the record before.
CUT = "\nWARC/1.0\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_SEGMENT = (
    "file string, block long, at long, size long, ends long, leaves long, record_id string, record_type string, "
    "refers_to string, uri string, payload_bytes long, payload_digest string, whole boolean, content binary"
)


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32."""
    digits = F.sha1(payload.cast("binary"))
    parts = (F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write a WARC record per row of ``pages`` (``page_id, url, html``) to new archives under ``path``.

    Of equal payloads of at least ``revisit_from`` bytes only the page with the
    largest id is stored; the others refer to it. A null page has an empty
    payload, a null address an empty one. Archives are plain, so that many tasks
    can read one. Pages repeated under one id are written as often, and each
    payload is judged by itself. Pages without an id are always stored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id"), "url", html.alias("html"), payload_digest(html).alias("digest"))
    sized = pages.where(F.octet_length("html") >= revisit_from).select("page_id", "digest")
    stored = sized.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    stored = stored.where("least < refers_to").drop("least")
    revisits = sized.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    # Written first, so that its true size decides how it is joined to the pages.
    rows = pages.join(saved(revisits, "warc-revisits"), ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("unknown")), F.lit(">"))

    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(OPENING.decode()),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", name("refers_to")))).otherwise(""),
        line("Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _read_record(segment: bytes) -> dict | None:
    """The record that would begin right before ``segment``, or None where no header follows."""
    head = segment.find(b"\r\n\r\n")
    if head < 0:
        return None
    fields = dict(x.split(b": ", 1) for x in segment[:head].split(b"\r\n") if b": " in x)
    length = fields.get(b"Content-Length", b"")
    if not length.isdigit():
        return None

    def text(name: bytes) -> str | None:
        return fields[name].decode(errors="replace") if name in fields else None

    size = head + 4 + int(length)
    found = {
        "ends": len(OPENING) + size + 4, "record_id": text(b"WARC-Record-ID"), "record_type": text(b"WARC-Type"),
        "refers_to": text(b"WARC-Refers-To"), "uri": text(b"WARC-Target-URI"), "whole": size <= len(segment),
    }
    if found["record_type"] == "revisit":
        declared = text(b"WARC-Payload-Digest") or ""
        stated = fields.get(b"Payload-Length", b"")
        found |= {"payload_digest": declared.removeprefix("sha1:"), "payload_bytes": int(stated) if stated.isdigit() else None}
    elif found["whole"]:
        found |= _payload(segment[head + 4 : size])
    return found


def _payload(block: bytes) -> dict:
    """Length and digest of what follows the HTTP header, if the block has one."""
    at = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return {"payload_bytes": len(block) - at, "payload_digest": _digest(block[at:])}


def _segments(spark: SparkSession, path: str, with_content: bool) -> DataFrame:
    """Every stretch of the archives that follows an opening line, with offsets inside its block."""
    names = [f.split()[0] for f in _SEGMENT.split(", ")]
    schema = pa.schema(
        [(n, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[t])
         for n, t in (f.split() for f in _SEGMENT.split(", "))]
    )

    def flush(rows: list[dict]) -> pa.RecordBatch:
        # From the back: where the chain of successors that starts here leaves the block.
        leaves: dict[int, int] = {}
        for row in reversed(rows):
            if row.get("ends") is not None:
                row["ends"] += row["at"]
                row["leaves"] = leaves[row["at"]] = leaves.get(row["ends"], row["ends"])
        return pa.record_batch([pa.array([r.get(n) for r in rows], schema.field(n).type) for n in names], schema=schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, at, rows = None, 0, []
        for batch in batches:
            for file, block, value in zip(*(batch.column(i) for i in range(3))):
                key, value = (file.as_py(), block.as_py()), value.as_py()
                if key != here:
                    if rows:
                        yield flush(rows)
                    here, at, rows = key, 0, []
                    if key[1] == 0:  # a file's first record has no line feed before it
                        value, at = value.removeprefix(OPENING), len(OPENING)
                row = {"file": key[0], "block": key[1], "at": at - len(OPENING), "size": len(value)}
                if with_content:
                    row["content"] = value
                else:
                    row |= _read_record(value) or {}
                rows.append(row)
                at += len(value) + len(CUT)
                if with_content and len(rows) >= 100:
                    yield flush(rows)
                    rows = []
        if rows:
            yield flush(rows)

    lines = spark.read.option("lineSep", CUT).text(path)
    lines = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    return lines.mapInArrow(scan, _SEGMENT)


def _real_entries(found: DataFrame) -> DataFrame:
    """``file, start``: for every block that a record starts in, the first real one, by pointer jumping."""
    exits = found.where("ends is not null").select("file", "leaves").distinct()
    entries = found.where("ends is not null").select("file", F.col("start"), "leaves")
    entries = entries.join(exits.withColumnRenamed("leaves", "start"), ["file", "start"], "left_semi").union(
        entries.where("start = 0")
    )
    jumps = saved(entries.select("file", F.col("start").alias("a"), F.col("leaves").alias("b")).distinct(), "warc-jumps")
    reached = saved(jumps.where("a = 0").select("file", "a"), "warc-reached")
    while True:
        # Places reached double their distance from the start with every pass.
        further = reached.join(jumps, ["file", "a"]).select("file", F.col("b").alias("a"))
        more = saved(reached.union(further).distinct(), "warc-reached")
        then = jumps.select("file", F.col("a").alias("b"), F.col("b").alias("c"))
        jumps = saved(jumps.join(then, ["file", "b"]).select("file", "a", F.col("c").alias("b")), "warc-jumps")
        reached = more
        if jumps.isEmpty():
            return reached.withColumnRenamed("a", "start")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, start, record_id, record_type, refers_to, uri, payload_bytes, payload_digest`` of every real record.

    Reads plain archives under ``path``. Offsets count bytes from the start of
    the file. For revisits, length and digest are those the record states. A
    damaged record ends its file's chain; what follows it isn't returned.
    """
    raw = saved(_segments(spark, path, False).drop("content"), "warc-segments")
    sizes = raw.groupBy("file", "block").agg(F.max(F.col("at") + F.col("size") + len(OPENING) + len(CUT)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    bases = sizes.select("file", "block", before.alias("base"))
    found = raw.join(bases, ["file", "block"]).withColumns(
        {"start": F.col("at") + F.col("base"), "ends": F.col("ends") + F.col("base"), "leaves": F.col("leaves") + F.col("base")}
    )
    found = saved(found.drop("base", "size"), "warc-candidates")
    entries = _real_entries(found).withColumn("entry", F.lit(True))

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        """Mark each segment of a block with the real record it belongs to, if that starts in the block."""
        rows = rows.sort_values("start")
        wanted, owner, owners = None, None, []
        for start, ends, entry in zip(rows["start"], rows["ends"], rows["entry"]):
            if entry is True or start == wanted:
                wanted, owner = ends, start
            owners.append(owner)
        return rows[["file", "block", "at", "start"]].assign(owner=owners)

    marks = found.select("file", "block", "at", "start", "ends").join(entries, ["file", "start"], "left")
    marks = marks.select("file", "block", "at", "start", "ends", "entry").groupBy("file", "block").applyInPandas(
        follow, "file string, block long, at long, start long, owner double"
    )
    marks = saved(marks.withColumn("owner", F.col("owner").cast("long")), "warc-marks")
    real = found.join(marks.where("owner = start").select("file", "start"), ["file", "start"], "left_semi")
    columns = ["file", "start", "record_id", "record_type", "refers_to", "uri", "payload_bytes", "payload_digest"]
    plain = real.where("whole or record_type = 'revisit'").select(*columns)
    broken = saved(real.where("not whole and record_type <> 'revisit'"), "warc-broken")
    if broken.isEmpty():
        return plain
    return plain.union(_joined_up(spark, path, marks, broken).select(*columns))


def _joined_up(spark: SparkSession, path: str, marks: DataFrame, broken: DataFrame) -> DataFrame:
    """Records whose payload holds opening lines, put together from their segments."""
    last = F.last("owner", ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    parts = marks.withColumn("owner", last).join(
        broken.select("file", F.col("start").alias("owner")), ["file", "owner"], "left_semi"
    )
    contents = _segments(spark, path, True).select("file", "block", "at", "content")
    parts = parts.join(contents, ["file", "block", "at"]).groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("start", "content"))).alias("parts")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, owner, pieces in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = _read_record(CUT.encode().join(p["content"] for p in pieces))
                yield pa.record_batch(
                    [pa.array([v]) for v in (file, owner, found.get("payload_bytes"), found.get("payload_digest"))],
                    names=["file", "start", "payload_bytes", "payload_digest"],
                )

    whole = parts.mapInArrow(join, "file string, start long, payload_bytes long, payload_digest string")
    return broken.drop("payload_bytes", "payload_digest").join(whole, ["file", "start"])


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page of the ``pages`` table and report the records read back from the archives."""
    path = run_dir(spark, "archives")
    write_pages(read_table(spark, tables_dir, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return read_records(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
        "uri",
    )
