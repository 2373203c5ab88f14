"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file starts with a version block whose last line names the fields of the record headers;
every record follows as such a header line and as many bytes as it declares. The converter
makes the WARC identifiers, dates, types and digests that ARC lacks: a record that holds an HTTP
response becomes a response, any other (such as a DNS lookup) a resource of its content type. Of
responses with equal payloads the earliest capture stays and the others revisit it; payloads
shorter than 100 bytes are always kept.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_dir
from tillroll.work_tables import WorkTables

SHORTEST_REVISITED = 100
RECORDS_PER_FILE = 4000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = b"\x1f\x8b"


def _plain(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == _GZIP else data


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record of one or more joined ARC archives.

    The URL may hold spaces, so fields are taken from the right. A header that does not match
    its version's fields, or a record cut short, raises ``ValueError``.
    """
    data, at, fields = _plain(data), 0, []
    while at < len(data):
        if data[at : at + 1] == b"\n":
            at += 1
            continue
        line_end = data.index(b"\n", at)
        line = data[at:line_end].decode("utf-8", "replace")
        size = int(line.rsplit(" ", 1)[-1])
        content = data[line_end + 1 : line_end + 1 + size]
        if len(content) < size:
            raise ValueError(f"record cut short: {line[:200]}")
        at = line_end + 1 + size
        if line.startswith("filedesc://"):
            fields = content.decode().split("\n")[1].split(" ")
            continue
        values = line.rsplit(" ", len(fields) - 1)
        if len(values) != len(fields):
            raise ValueError(f"header does not match its version: {line[:200]}")
        yield dict(zip(fields, values, strict=True)), content


def _split_http(block: bytes) -> tuple[str | None, bytes]:
    """The head and payload of an HTTP response; any other block is all payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, _, payload = block.partition(_END.encode())
    return head.decode("utf-8", "replace"), payload


def read_arc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per ARC record, with the identifiers that WARC needs.

    ``uri, ip, content_type, captured`` (ISO), ``record_id, http_head`` (null unless the record is an
    HTTP response), ``payload, payload_bytes, digest``. Without ``with_payload`` that column is null.
    """
    names = [
        "uri", "ip", "content_type", "captured", "record_id", "http_head", "payload", "payload_bytes", "digest"
    ]
    kinds = [pa.string()] * 6 + [pa.binary(), pa.int64(), pa.string()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in arc_records(content.as_py()):
                    head, payload = _split_http(block)
                    day = fields["Archive-date"]
                    captured = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z"
                    digest = hashlib.sha256(payload).hexdigest()
                    name = f"{fields['URL']} {captured} {digest}"
                    rows.append(
                        (fields["URL"], fields["IP-address"], fields["Content-type"], captured,
                         f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", head,
                         payload if with_payload else None, len(payload), digest)
                    )
                if rows:
                    columns = zip(zip(*rows, strict=True), kinds, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(
        parse,
        "uri string, ip string, content_type string, captured string, record_id string, http_head string, "
        "payload binary, payload_bytes long, digest string",
    )


def _record(revisit: Column) -> Column:
    """The bytes of one WARC record, without the two line ends that close it."""
    http = F.col("http_head").isNotNull()
    head = F.when(http, F.concat("http_head", F.lit(_END))).otherwise("").cast("binary")
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    lines = [
        F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "captured"),
        F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), "first.record_id")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Date: "), "first.captured")),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit(_END)).cast("binary")
    return F.concat(header, block).cast("string")


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Write every record of the ARC archives under ``arc_path`` as gzipped WARC files.

    Only the first captures of repeated payloads are looked up; the archives are read a second
    time rather than shuffling payloads. Equal capture times are decided by record id.
    """
    first = (
        read_arc(spark, arc_path, with_payload=False)
        .where((F.col("payload_bytes") >= SHORTEST_REVISITED) & F.col("http_head").isNotNull())
        .groupBy("digest")
        .agg(F.min(F.struct("captured", "record_id")).alias("first"), F.count(F.lit(1)).alias("records"))
        .where("records > 1")
        .select("digest", "first")
    )
    firsts_path = f"{work_dir(spark)}/first-captures-{uuid.uuid4().hex}"
    first.write.parquet(firsts_path)
    records = read_arc(spark, arc_path).join(spark.read.parquet(firsts_path), "digest", "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False)) & F.col("http_head").isNotNull()
    (
        records.select(_record(revisit).alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(warc_path)
    )


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every WARC record."""
    data, at = _plain(data), 0
    while at < len(data):
        end = data.index(_END.encode(), at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record.

    ``record_id, record_type, uri, captured, digest, refers_to, refers_to_date, http_head,
    payload``; the payload of a revisit is null, and so is the head of a resource.
    """
    headers = (
        "warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-payload-digest",
        "warc-refers-to", "warc-refers-to-date",
    )
    names = [
        "record_id", "record_type", "uri", "captured", "digest", "refers_to", "refers_to_date",
        "http_head", "payload",
    ]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for found, block in warc_records(content.as_py()):
                    head, payload = _split_http(block)
                    body = None if found["warc-type"] == "revisit" else payload
                    rows.append((*map(found.get, headers), head, body))
                if rows:
                    kinds = [pa.string()] * 8 + [pa.binary()]
                    columns = zip(zip(*rows, strict=True), kinds, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(
        parse, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names)
    )


def read_measured(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record with ``payload_bytes`` and ``payload_digest`` as measured on reading.

    The other columns are those of :func:`read_warc` but the payload. A revisit has the figures of
    the response it refers to. The result fails where a record's own headers say otherwise.
    """
    measured = read_warc(spark, path).select(
        "*",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    # Written without the payloads, so that they are read only once.
    records = WorkTables(spark, "measured").write(measured.drop("payload"), "records")
    revisited = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    # Captures of the same page in the same second share their identifier and their payload.
    figures = F.struct("payload_bytes", "payload_digest")
    referred = (
        records.where("record_type != 'revisit'")
        .join(revisited, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(figures).alias("referred"))
    )
    found = records.join(referred, "refers_to", "left").withColumn(
        "found", F.when(F.col("record_type") == "revisit", F.col("referred")).otherwise(figures)
    )
    declared = F.regexp_extract("http_head", r"(?i)(?:^|\n)Content-Length: *(\d+)", 1)
    fits = (F.concat(F.lit("sha256:"), "found.payload_digest") == F.col("digest")) & (
        F.coalesce(declared, F.lit("")).isin("") | (declared == F.col("found.payload_bytes").cast("string"))
    )
    damaged = F.raise_error(F.concat(F.lit("payload differs from its headers: "), "record_id"))
    checked = F.when(F.coalesce(fits, F.lit(False)), F.col("found")).otherwise(damaged)
    return found.withColumn("found", checked).select(
        *[name for name in records.columns if not name.startswith("payload_")], "found.*"
    )
