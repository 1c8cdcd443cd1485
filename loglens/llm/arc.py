"""Conversion of legacy ARC archives to WARC, and reading WARC archives back.

An ARC file starts with a version block whose first line tells the layout of all
header lines after it. A record is a header line, as many bytes as it declares, and a
line end. The parts that WARC asks for and ARC lacks (record ids, types, digests) are
derived from the record itself, so converting again gives the same archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized

#: Fields after the URL in a header line, by the version that the version block names.
ARC_FIELDS = {
    b"1": ("ip", "date", "content_type", "length"),
    b"2": ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
RECORD = ("record_id string, warc_type string, target_uri string, date string, ip string, content_type string, "
          "refers_to string, http_header binary, payload binary, payload_length long, payload_digest string")
_NAMES = [f.split()[0] for f in RECORD.split(", ")]
#: Up to so many shared payloads (some 200 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 200_000


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(file: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The file's records as WARC fields, version blocks left out.

    Lines that don't fit the current version's layout are passed over, as blank lines
    between records are. A last record with fewer bytes than declared is kept as it is.
    """
    fields, position = ARC_FIELDS[b"1"], 0
    while line := file.readline():
        start, position = position, position + len(line)
        parts = line.rstrip(b"\r\n").rsplit(b" ", len(fields))
        version_block = line.startswith(b"filedesc://")
        if version_block:
            parts = line.rstrip(b"\r\n").rsplit(b" ", 4 if line.count(b" ") < 9 else 9)
        if (len(parts) != len(fields) + 1 and not version_block) or not parts[-1].isdigit():
            continue
        content = file.read(int(parts[-1]))
        position += len(content)
        if version_block:
            fields = ARC_FIELDS.get(content.split(b" ", 1)[0].strip(), fields)
            continue
        known = {k: v.decode("utf-8", "replace") for k, v in zip(("url", *fields), parts, strict=True)}
        header, body = b"", content
        if content.startswith(b"HTTP/") and b"\r\n\r\n" in content:
            end = content.index(b"\r\n\r\n") + 4
            header, body = content[:end], content[end:]
        day = known["date"].ljust(14, "0")
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}",
            "warc_type": "response" if header else "resource", "target_uri": known["url"],
            "date": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z", "ip": known["ip"],
            "content_type": "application/http; msgtype=response" if header else known["content_type"], "refers_to": None,
            "http_header": header, "payload": body, "payload_length": len(body), "payload_digest": sha1_base32(body),
        }


def warc_records(file: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The records of a WARC file. Digests of payloads that are there are computed anew; a
    revisit has the digest and length that its headers state."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers[key.strip().lower()] = value.strip()
        content = file.read(int(headers["content-length"]))
        header, body = b"", content
        if headers.get("content-type", "").startswith("application/http"):
            end = content.index(b"\r\n\r\n") + 4
            header, body = content[:end], content[end:]
        revisit = headers["warc-type"] == "revisit"
        yield {
            "record_id": headers["warc-record-id"].strip("<>"), "warc_type": headers["warc-type"],
            "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"), "ip": headers.get("warc-ip-address"),
            "content_type": headers.get("content-type"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "http_header": header, "payload": None if revisit else body, "payload_length": None if revisit else len(body),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1_base32(body),
        }


def read_archives(spark: SparkSession, path: str, parse: Callable[[io.BufferedIOBase, str], Iterator[dict]]) -> DataFrame:
    """All records of the archive files in a folder, compressed or not.

    One task holds the compressed bytes of a file at a time and the records of a few
    megabytes, so archives may have up to some hundred megabytes.
    """
    types = spark.createDataFrame([], RECORD).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            kinds = {"payload_length": pa.int64(), "http_header": pa.binary(), "payload": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in _NAMES], _NAMES)

        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data = pa.BufferReader(content.as_buffer())
                packed = data.read(2) == b"\x1f\x8b"
                data.seek(0)
                rows, held = [], 0
                for row in parse(gzip.GzipFile(fileobj=data) if packed else io.BufferedReader(data), name.as_py().rpartition("/")[2]):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if held > 4_000_000 or len(rows) == 2_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                yield batch_of(rows)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(run, types))


def mark_revisits(records: DataFrame, rank: Column, at_least: int = 0) -> DataFrame:
    """Turn repeated payloads into revisits of one record.

    Of the responses with equal payloads of ``at_least`` so many bytes, the one with the
    largest ``rank`` stays (ties: the largest record id); the others keep their HTTP
    header and refer to it.
    """
    repeatable = records.where((F.col("warc_type") == "response") & (F.col("payload_length") >= at_least))
    shared = materialized(repeatable.groupBy("payload_digest").agg(
        F.max(F.struct(rank.alias("rank"), "record_id"))["record_id"].alias("first_id"), F.count("*").alias("n"))
        .where("n > 1").select("payload_digest", "first_id"), "shared-payloads")
    shared = F.broadcast(shared) if shared.count() <= BROADCAST_ROWS else shared
    again = ((F.col("warc_type") == "response") & (F.col("payload_length") >= at_least)
             & F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id")))
    return records.join(shared, "payload_digest", "left").withColumn("_again", again).select(
        *[{"warc_type": F.when(F.col("_again"), "revisit").otherwise(F.col("warc_type")),
           "refers_to": F.when(F.col("_again"), F.col("first_id")),
           "payload": F.when(~F.col("_again"), F.col("payload"))}.get(n, F.col(n)).alias(n) for n in _NAMES])


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as compressed WARC files; fails if ``path`` exists.

    Records are written as lines whose line end is the two blank lines that close a record.
    """
    header, body = F.coalesce("http_header", F.lit(b"")), F.coalesce("payload", F.lit(b""))
    fields = {
        "WARC-Type": F.col("warc_type"), "WARC-Record-ID": F.format_string("<%s>", "record_id"), "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"), "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(F.col("refers_to").isNotNull(), F.format_string("<%s>", "refers_to")),
        "WARC-Profile": F.when(F.col("warc_type") == "revisit",
                               F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        "Content-Type": F.col("content_type"), "Content-Length": (F.octet_length(header) + F.octet_length(body)).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit("\r\n")), F.lit("")) for k, v in fields.items()]
    record = F.concat(F.concat(F.lit("WARC/1.0\r\n"), *lines, F.lit("\r\n")).cast("binary"), header, body)
    # the text sink writes the bytes of a string as they are
    (records.select(record.cast("string").alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path))
