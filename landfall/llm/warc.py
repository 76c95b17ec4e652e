"""Writes pages to WARC archives and reads archives back.

A long record is cut into segments: the first one names the record, the others are continuation
records that name the first one as their origin. Reading groups them by origin, puts them in the
order of their segment numbers, checks the total length and undoes the chunked transfer framing.

Archives are written and read by Spark's text source with the mark between records as its line
end, so they may lie in any store, and a task holds one record at a time. A payload of an archive made
elsewhere may hold that mark too: pieces are put together again until a record has its stated length.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import settled, text_bytes

VERSION = "WARC/1.1\r\n"
#: What records of all versions start with.
MARK = "WARC/1."
#: Bytes of a segment, and of a chunk of the transfer framing.
SEGMENT_BYTES = 1_000_000
CHUNK_BYTES = 64_000

#: Records that are handed on at one time, and about their bytes.
BATCH = 1000
BATCH_BYTES = 8_000_000

_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing. Chunks also end inside every mark between records that the
    payload itself may hold, so that no reader takes it for one."""
    mark, cuts, at = MARK.encode(), set(range(0, len(payload), size)), -1
    while (at := payload.find(mark, at + 1)) >= 0:
        cuts.add(at + 4)
    cuts = [*sorted(cuts), len(payload)]
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        if len(body) < end + 4 + size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _record(block: bytes, **fields: object) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def records_of(name: str, url: str | None, payload: bytes, origin: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit of origin, or a response in as many segments as it takes."""
    url = re.sub(r"\s", "%20", url) if url else None
    common = dict(WARC_Date="2024-03-01T00:00:00Z", WARC_Target_URI=url, WARC_Payload_Digest=f"sha1:{digest(payload)}")
    if origin is not None:
        yield _record(_HEAD + b"\r\n", WARC_Type="revisit", WARC_Record_ID=f"<{name}>", **common, WARC_Refers_To=f"<{origin}>",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      Content_Type="application/http; msgtype=response")
        return
    block = _HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    pieces = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    several = len(pieces) > 1
    yield _record(pieces[0], WARC_Type="response", WARC_Record_ID=f"<{name}>", **common,
                  WARC_Segment_Number=1 if several else None, Content_Type="application/http; msgtype=response")
    for n, piece in enumerate(pieces[1:], 2):
        yield _record(piece, WARC_Type="continuation", WARC_Record_ID=f"<{name}:{n}>", WARC_Date=common["WARC_Date"],
                      WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Number=n,
                      WARC_Segment_Total_Length=len(block) if n == len(pieces) else None)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_revisit: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes a record per page to gzipped archives in the new folder path.

    Of pages with equal payloads of at least least_revisit bytes, the one with the largest key is
    the response and the others revisit it. Null payloads count as empty. Keys must be there and
    unique to be told apart when read again.
    """
    rows = pages.select(F.col(key).cast("string").alias("name"), F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        text_bytes(payload).alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    # Equal payloads come together as keys and digests alone; the payloads are dealt by key.
    digests = settled(rows.where(F.octet_length("payload") >= least_revisit).select("name", "key", "sha"))
    first = digests.groupBy("sha").agg(F.max("key").cast("string").alias("origin"))
    revisits = settled(digests.join(first, "sha").where("name <> origin").select(F.col("name").alias("_name"), F.col("sha").alias("_sha"), "origin")
                       .distinct())
    rows = (rows.join(revisits, (F.col("name") == F.col("_name")) & (F.col("sha") == F.col("_sha")), "left")
            .select("name", "url", "payload", "origin"))

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            for name, link, data, origin in zip(*(c.to_pylist() for c in t.columns)):
                name, origin = f"urn:page:{name}", None if origin is None else f"urn:page:{origin}"
                made = list(records_of(name, link, data, origin, segment_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])
    (rows.mapInArrow(run, "value binary").select(F.concat(F.lit(VERSION), F.col("value").cast("string")).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


_PARSED = ("record_id string, type string, url string, payload_digest string, refers_to string, origin_id string, "
           "segment int, total_length long, whole boolean, block binary")


def _split(record: bytes) -> tuple[dict[str, str], bytes | None, int | None]:
    """Fields, block and stated length of a record; None for a part that isn't there."""
    head, blank, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
    size = fields.get("content-length", "")
    return fields, block if blank else None, int(size) if size.isdigit() else None


def _records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Whole records from the pieces (file, bytes) between marks, each file's in order. A record takes
    pieces until it has its stated length or its file ends."""
    held, missing, place = [], 0, None
    for file, piece in pieces:
        if held and file == place and missing > 0:
            held.append(piece)
            missing -= len(MARK) + len(piece)
            continue
        if held:
            yield _split(MARK.encode().join(held))
        _, block, size = _split(piece)
        held, missing, place = [piece], (size or 0) - len(block or b""), file
    if held:
        yield _split(MARK.encode().join(held))


def _parsed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bare = lambda v: v.strip("<>") if v else None
    number = lambda v: int(v) if v and v.isdigit() else None
    kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
    names = [f.split(" ")[0] for f in _PARSED.split(", ")]
    made = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    rows, held = [], 0
    for fields, block, size in _records(p for t in tables for p in zip(t["file"].to_pylist(), t["value"].to_pylist())):
        if block is None or size is None:
            continue
        get = fields.get
        origin, record = bare(get("warc-segment-origin-id")), bare(get("warc-record-id"))
        rows.append((record, get("warc-type"), get("warc-target-uri"), (get("warc-payload-digest") or "").removeprefix("sha1:") or None,
                     bare(get("warc-refers-to")), origin or record, number(get("warc-segment-number")),
                     number(get("warc-segment-total-length")), len(block) >= size, block[:size]))
        held += len(block)
        if held > BATCH_BYTES or len(rows) == BATCH:
            yield made(rows)
            rows, held = [], 0
    if rows:
        yield made(rows)


def _payloads(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for t in tables:
        out = []
        for block, whole in zip(t["block"].to_pylist(), t["whole"].to_pylist()):
            head, _, body = block.partition(b"\r\n\r\n")
            try:
                out.append((unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body) if whole else None)
            except ValueError:
                out.append(None)
        kept = [n for n in t.schema.names if n not in ("block", "whole")]
        yield pa.RecordBatch.from_arrays([*(t[n] for n in kept), pa.array(out, pa.binary()), pa.array(map(
            lambda p: None if p is None else len(p), out), pa.int64()), pa.array(map(lambda p: None if p is None else digest(p), out), pa.string())],
            [*kept, "payload", "payload_bytes", "found_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in the archives of a folder: record_id, type, url, payload_digest
    (as the record states it), refers_to, payload, payload_bytes and found_digest (of the payload).

    A record whose segments are missing, repeated or of the wrong total length, or whose framing is
    broken, has a null payload. A revisit has an empty one: refers_to names the record that has it.
    Archives of versions 1.0 and 1.1 are read. Other records, such as requests, are left out.
    """
    raw = spark.read.option("lineSep", MARK).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    parsed = raw.mapInArrow(_parsed, _PARSED)
    single = parsed.where("segment is null and type in ('response', 'revisit')")
    # Segments of one record, whose number its length bounds.
    joined = (parsed.where("segment is not null").groupBy("origin_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total_length").alias("total"),
        F.every("whole").alias("whole"), F.min(F.when(F.col("segment") == 1, F.struct("record_id", "type", "url", "payload_digest", "refers_to"))).alias("first")))
    size = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    in_order = F.forall(F.transform("parts", lambda p, i: p["segment"] == i + 1), lambda x: x)
    joined = joined.where("first is not null").select(
        "first.*", (F.col("whole") & in_order & F.coalesce(size == F.col("total"), F.lit(False))).alias("whole"),
        F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary").alias("block"))
    names = ["record_id", "type", "url", "payload_digest", "refers_to", "whole", "block"]
    return single.select(names).unionByName(joined.select(names)).mapInArrow(
        _payloads, "record_id string, type string, url string, payload_digest string, refers_to string, payload binary, "
                   "payload_bytes long, found_digest string")
