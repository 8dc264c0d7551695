"""Web archives: write pages as WARC records, and read archives that may be damaged.

Equal payloads are stored once; later records revisit the stored one. The
reader checks every record. Where a check fails it searches for the next gzip
member or version line that begins a sound record, goes on from there, and
reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored
from keyloom.session import broadcast_if_small, work_path

_CRLF = "\r\n"
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}{_CRLF}"
_FILE_BYTES = 32 << 20
_BROADCAST_ROWS = 200_000
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_FIELDS = ("record_type", "record_id", "target_uri", "refers_to", "payload_digest")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                   body_col: str = "html", min_revisit_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` to archive files below ``path``.

    Of rows with equal bodies of at least ``min_revisit_bytes``, the one with
    the largest id holds the body; the others are revisit records that refer
    to it. Rows that repeat that id all hold it. A null body is an empty one. Files hold
    about 32 MB, by the mean size of a record.
    """
    page = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("rank"),
                        F.coalesce(uri_col, F.lit("")).alias("uri"),
                        F.coalesce(body_col, F.lit("")).alias("body"))
    page = page.withColumns({"digest": F.sha1(F.col("body").cast("binary")),
                             "bytes": F.octet_length("body").cast("long")})
    total, count = page.agg(F.sum(F.col("bytes") + 600), F.count(F.lit(1))).first()
    shared = (page.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest", "bytes")
              .agg(F.max("rank").alias("holder"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    page = page.join(broadcast_if_small(shared, _BROADCAST_ROWS), ["digest", "bytes"], "left")
    revisit = F.col("holder").isNotNull() & ~F.col("rank").eqNullSafe(F.col("holder"))

    def field(name, value):
        return F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))

    identity = F.concat(F.lit(f"<{_ID}"), F.coalesce("id", F.lit("")), F.lit(">"))
    refers = F.concat(F.lit(f"<{_ID}"), F.col("holder").cast("string"), F.lit(">"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                        "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("body")))
    record = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", identity), field("WARC-Date", now),
        field("WARC-Target-URI", F.regexp_replace("uri", r"[\x00-\x20\x7F]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", refers),
                                 field("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_CRLF), block, F.lit(_CRLF))
    per_file = max(1, int(_FILE_BYTES * count / max(total or 1, 1)))
    # the line separator is the second of the two line ends that close a record
    (page.select(record.alias("value")).write.option("lineSep", _CRLF)
     .option("maxRecordsPerFile", per_file).text(path))


class Damaged(Exception):
    """A record or gzip member that fails a check, with the sound records found in it."""

    def __init__(self, problem: str, records: list[dict] | tuple = ()):
        super().__init__(problem)
        self.records = records


def _plain_record(data: bytes, at: int) -> tuple[int, dict]:
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or head_end < 0:
        raise Damaged("no record header")
    lines = data[at:head_end].decode("utf-8", "replace").split(_CRLF)[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not head.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    begin = head_end + 4
    end = begin + int(head["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    if head.get("content-type", "").startswith("application/http"):
        http_end = data.find(b"\r\n\r\n", begin, end)
        begin = http_end + 4 if http_end >= 0 else begin
    payload = data[begin:end]
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    if len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    kind = head.get("warc-type")
    if kind != "revisit":
        found = hashlib.sha1(payload).hexdigest()
        if digest and digest.lower() != found:
            raise Damaged("payload digest differs")
        digest = found
    return end + 4, {
        "record_type": kind, "record_id": head.get("warc-record-id", "").strip("<>"),
        "target_uri": head.get("warc-target-uri"), "payload_digest": digest.lower(),
        "refers_to": head.get("warc-refers-to", "").strip("<>") or None, "payload": payload}


def _inflated(data: bytes, at: int, step: int = 1 << 16) -> tuple[int, bytes, str | None]:
    """End and contents of the gzip member at ``at``; of a damaged one, what comes before the damage."""
    unzip, parts, fed, problem = zlib.decompressobj(31), [], at, None
    try:
        while not unzip.eof and fed < len(data):
            parts.append(unzip.decompress(data[fed:fed + step]))
            fed += step
    except zlib.error as error:
        if step > 256:  # a failed step gives nothing, so take short ones up to the damage
            return _inflated(data, at, 256)
        problem = f"gzip member: {error}"
    if problem is None and not unzip.eof:
        problem = "gzip member is cut off"
    return min(fed, len(data)) - len(unzip.unused_data), b"".join(parts), problem


def _member(data: bytes, at: int) -> tuple[int, list[dict]]:
    end, plain, problem = _inflated(data, at)
    records, inner = [], 0
    while inner < len(plain):
        try:
            inner, record = _plain_record(plain, inner)
            records.append(record)
        except Damaged as error:
            problem = problem or f"in a gzip member: {error}"
            following = _VERSION_LINE.search(plain, inner + 1)
            inner = following.start() if following else len(plain)
    if problem:
        raise Damaged(problem, records)
    return end, records


def salvage(data: bytes):
    """Yield ``(offset, length, record, problem)`` over an archive, in order.

    ``record`` is None for a gap; ``problem`` then names the first check that
    failed there. Records and gaps together cover every byte. Sound records of a
    damaged gzip member follow its gap, with the place that the member has in it.
    """
    at, gap, problem, rescued = 0, None, None, []
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                end, records = _member(data, at)
            else:
                end, record = _plain_record(data, at)
                records = [record]
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            rescued += [(at, record) for record in error.records]
            following = _RECORD_START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, None, problem
            yield from ((start, at - start, record, None) for start, record in rescued)
            gap, rescued = None, []
        for record in records:
            yield at, end - at, record, None
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None, problem
        yield from ((start, len(data) - start, record, None) for start, record in rescued)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every sound record and every quarantined gap of the archives below ``path``.

    Columns: ``path, offset, length`` of the record, its gzip member or the
    gap; the record's fields, ``payload_bytes`` and ``payload``, null for a
    gap; ``problem``, null for a record. One task reads a whole file, of up to
    2 GB. An empty file gives no row.
    """
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                name, rows = batch.column(0)[i].as_py(), []
                size = 0
                for offset, length, record, problem in salvage(batch.column(1)[i].as_py()):
                    record = record or {}
                    body = record.get("payload")
                    rows.append({"path": name, "offset": offset, "length": length,
                                 "payload_bytes": None if body is None else len(body),
                                 "payload": body if with_payload else None, "problem": problem}
                                | {k: record.get(k) for k in _FIELDS})
                    size += len(body or b"") * with_payload + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                        *[(k, pa.string()) for k in _FIELDS], ("payload_bytes", pa.int64()),
                        ("payload", pa.binary()), ("problem", pa.string())])
    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        run, "path string, offset long, length long, "
        + "".join(f"{k} string, " for k in _FIELDS)
        + "payload_bytes long, payload binary, problem string"))


def archived_pages(spark: SparkSession, base_dir: str, archive_path: str | None = None) -> DataFrame:
    """Write all pages to archives, read these back, and list each page's record.

    A revisit has the size and digest of the payload it refers to.
    """
    path = archive_path or work_path(spark, "page-archives")
    write_archives(corpus_table(spark, base_dir, "pages"), path)
    records = stored(read_archives(spark, path, with_payload=False)
                     .where("problem IS NULL").drop("payload"), "page-records")
    number = F.expr(f"try_cast(substring(record_id, {len(_ID) + 1}) AS long)")
    held = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), "payload_digest",
        F.col("payload_bytes").alias("held_bytes")).distinct()
    revisits = records.where("record_type = 'revisit'").join(
        held, ["refers_to", "payload_digest"], "left")
    columns = [number.alias("page_id"), "payload_digest", "record_type"]
    return (records.where("record_type = 'response'")
            .select(*columns, "payload_bytes", F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits.select(
                *columns, F.col("held_bytes").alias("payload_bytes"),
                F.expr(f"CAST(substring(refers_to, {len(_ID) + 1}) AS long)").alias("refers_to"))))
