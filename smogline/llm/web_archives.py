"""Convert legacy ARC web archives to WARC archives, and read WARC archives back."""

from __future__ import annotations

import gzip
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.sources.tables import broadcast_if_small, output_dir, write_parquet

# Fields of an ARC header line by version of the format; only the URL may hold spaces.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "file_name", "length"),
}
ARCHIVE_BYTES = 32 << 20
HEADER_BYTES = 600
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_END = re.compile(rb"\r?\n\r?\n")

Record = dict[str, object]


def arc_records(data: bytes) -> Iterator[Record]:
    """Records of one ARC archive, found by their header lines and declared lengths.

    A version block sets the fields of the lines after it. Lines between records
    that are no header lines are skipped. A record that the end of the archive cuts
    short is marked as truncated.
    """
    fields, at = ARC_FIELDS[1], 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        is_version = line.startswith("filedesc:")
        values = line.rsplit(" ", 1 if is_version else len(fields) - 1)
        known = is_version or (len(values) == len(fields) and values[2].isdecimal())
        if not known or not values[-1].isdecimal():
            at = end + 1
            continue
        start, stop = end + 1, end + 1 + int(values[-1])
        block = data[start:stop]
        if is_version:
            fields = ARC_FIELDS[int(block.split(maxsplit=1)[0])]
        else:
            head = _HEAD_END.search(block) if block.startswith(b"HTTP/") else None
            cut = head.end() if head else 0
            yield {**dict(zip(fields, values)), "start": at, "http_head": block[:cut], "payload": block[cut:], "truncated": stop > len(data)}
        at = stop


def warc_records(data: bytes) -> Iterator[Record]:
    """Records of one WARC archive; names of header fields are in lower case."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start, stop = end + 4, end + 4 + int(fields["content-length"])
        block = data[start:stop]
        head = _HEAD_END.search(block) if block.startswith(b"HTTP/") else None
        cut = head.end() if head else 0
        yield {"fields": list(fields.items()), "http_head": block[:cut], "payload": block[cut:]}
        at = data.find(b"WARC/", stop)


def _read(spark: SparkSession, path: str, parse: Callable[[bytes], Iterator[Record]], schema: pa.Schema, ddl: str) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                waiting, size = [], 0
                data = content.as_buffer().to_pybytes()
                for record in parse(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data):
                    waiting.append({"archive": archive, **record})
                    size += len(record["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(waiting, schema)
                        waiting, size = [], 0
                yield pa.RecordBatch.from_pylist(waiting, schema)

    archives = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return archives.select("path", "content").mapInArrow(rows, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC archives under a path, version blocks left out.

    Archives may be compressed with gzip. Each is read by one task, so it should not
    be much larger than the customary 100 MB.
    """
    texts, blobs = ["archive", "url", "ip", "date", "content_type"], ["http_head", "payload"]
    schema = pa.schema([*[(c, pa.string()) for c in texts], ("start", pa.int64()), ("truncated", pa.bool_()), *[(c, pa.binary()) for c in blobs]])
    ddl = "archive string, url string, ip string, date string, content_type string, start bigint, truncated boolean, http_head binary, payload binary"
    return _read(spark, path, arc_records, schema, ddl)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC archives under a path: header fields, HTTP head and payload."""
    schema = pa.schema([("archive", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("http_head", pa.binary()), ("payload", pa.binary())])
    return _read(spark, path, warc_records, schema, "archive string, fields map<string,string>, http_head binary, payload binary")


def _payloads(records: DataFrame, order: Column, least_bytes: int) -> DataFrame:
    """Per distinct payload: its records, their bytes and, if there are several, the one that the others repeat."""
    several = (F.count(F.lit(1)) > 1) & (F.max(F.length("payload")) >= least_bytes)
    groups = records.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.length("payload") + F.length("http_head")).alias("bytes"),
        F.when(several, F.max_by(F.struct("id", "url", "date"), F.struct(order, "id"))).alias("original"),
    )
    return write_parquet(groups, output_dir(records.sparkSession, "payloads"))


def _with_originals(records: DataFrame, payloads: DataFrame, rows: int) -> DataFrame:
    """Add ``original``, the record that a record repeats.

    Payloads with more than a partition's share of the rows are few, and are broadcast.
    So are the others if few repeat; else a join meets them, in which these rows and
    those with a payload of their own are dealt out evenly.
    """
    share = max(1, rows // int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    repeated = payloads.where("original is not null")
    hot = repeated.where(F.col("n") > share).select("digest", F.col("original").alias("frequent"))
    rest = repeated.where(F.col("n") <= share).select(F.col("digest").alias("key"), "original")
    found = records.join(F.broadcast(hot), "digest", "left")
    key = F.when(F.col("frequent").isNull(), F.col("digest")).otherwise(F.col("id"))
    found = found.withColumn("key", key).join(broadcast_if_small(rest, 100_000), "key", "left")
    return found.withColumn("original", F.coalesce("frequent", "original")).drop("key", "frequent")


def convert_arc(archives: DataFrame, folder: str, order: Column, least_bytes: int = 1000) -> None:
    """Write the records of ``read_arc`` as WARC archives of about 32 MB each, compressed with gzip.

    Identifiers derive from a record's place and content, so a repeated run gives
    the same ones. Records with an HTTP head become responses, others resources. Of
    records with equal payloads of at least ``least_bytes``, the one with the largest
    ``order`` keeps its payload, and the others become revisits that refer to it.

    Dates of fewer than 14 digits are filled up with the earliest time. Empty
    payloads are kept as such. A record that was cut short is marked so and keeps
    what is left. Records stored twice are copies of each other. Without records,
    no archive holds any.
    """
    digits = F.concat(F.substring("date", 1, 14), F.substring(F.lit("00000101000000"), F.length("date") + 1, F.lit(14)))
    digest = F.sha1("payload")
    name = F.md5(F.concat_ws(" ", "archive", "start", "url", "date", digest))
    rows = archives.withColumns(
        {
            "date": F.regexp_replace(digits, r"^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z"),
            "digest": digest,
            "id": F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">")),
        }
    )
    payloads = _payloads(rows, order, least_bytes)
    count, size = payloads.agg(F.coalesce(F.sum("n"), F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    rows = _with_originals(rows, payloads, count)
    revisit = F.col("original.id") != F.col("id")
    is_http = F.length("http_head") > 0
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").when(is_http, "response").otherwise("resource"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, F.col("original.id")),
        "WARC-Refers-To-Target-URI": F.when(revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(revisit, F.col("original.date")),
        "WARC-Truncated": F.when(F.col("truncated"), "unspecified"),
        "X-Payload-Length": F.length("payload").cast("string"),
        "Content-Type": F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()])
    record = rows.select(F.concat(F.encode(lines, "UTF-8"), F.lit(b"\r\n\r\n"), block).cast("string"))
    per_archive = max(1, ARCHIVE_BYTES * count // (size + HEADER_BYTES * count))
    record.write.option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_archive).text(folder)
