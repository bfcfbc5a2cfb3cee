"""Conversion of legacy web archives (ARC) to WARC, and reading of WARC files.

An ARC file begins with a version block that names the version of its header lines; each record
then has one such line, which ends in the declared length, and as many bytes.  The conversion
makes up what WARC adds: identifiers, timestamps, record types and digests.  Archives are
written by Spark's text writer, whose line separator is the end of a WARC record, so any shared
file system will do and the files of lost tasks never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from gzip import decompress
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5
from warnings import warn

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import discard, materialize, run_folder, ship_package, shuffles_freed

LEAST_REPEATED = 1000
FILE_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
SCHEME = re.compile(rb"[A-Za-z][A-Za-z0-9+.-]*:")
HEADER_END = b"\r\n\r\n"

# Fields of a record's header line, by the version in the file's first block.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"],
}


def _header(line: bytes, fields: list[str], lost: bool) -> list[bytes] | None:
    """The fields of a record's header line; None if the line is something else.

    Where the place of the next header is ``lost``, only a line with a full URL counts as one."""
    parts = line.rstrip(b"\r").rsplit(b" ", len(fields) - 1)
    fits = len(parts) == len(fields) and parts[-1].isdigit() and parts[fields.index("date")].isdigit()
    return parts if fits and (not lost or SCHEME.match(parts[0])) else None


def parse_arc(data: bytes) -> Iterator[dict[str, str | bytes]]:
    """The records of an ARC file after its version block: the header line's fields and ``block``.

    URLs may contain spaces: what is too much for the version's fields belongs to them.  What is no
    record, as after a wrong length or a gap, comes as ``skipped``; reading goes on at the next
    line that is a header.  Files compressed by gzip, record by record or whole, are read as well.
    """
    if data.startswith(b"\x1f\x8b"):
        data = decompress(data)
    fields, at, lost = ARC_FIELDS[b"1"], 0, None
    while at < len(data):
        stop = data.find(b"\n", at)
        stop = stop if stop >= 0 else len(data)
        about = data.startswith(b"filedesc:", at)
        parts = _header(data[at:stop], ARC_FIELDS[b"1"] if about else fields, lost is not None)
        start = stop + 1
        end = start + int(parts[-1]) if parts else 0
        if not parts or end > len(data):
            if lost is None and data[at:stop].strip():
                lost = at
            at = start
            continue
        if lost is not None:
            yield {"skipped": data[lost:at]}
            lost = None
        at, block = end, data[start:end]
        if about:
            fields = ARC_FIELDS.get(block.split(b" ", 1)[0].strip(), fields)
        else:
            yield {name: part.decode("utf-8", "replace") for name, part in zip(fields, parts, strict=True)} | {"block": block}
    if lost is not None:
        yield {"skipped": data[lost:]}


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a WARC file, compressed by gzip or not: named fields in lower case, and the block."""
    if data.startswith(b"\x1f\x8b"):
        data = decompress(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        stop = data.index(HEADER_END, at)
        lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, at = stop + 4, stop + 4 + int(fields["content-length"])
        yield fields, data[start:at]


def _payload(block: bytes) -> tuple[bytes, bytes]:
    """A block's HTTP header, with the empty line that ends it, and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(HEADER_END)
    return head + end, payload


def _records(path: str, content: bytes) -> Iterator[tuple[str, str, str, str, bytes, bytes]]:
    """What a WARC record needs of each ARC record: identifier, URL, IP, timestamp, HTTP header and payload."""
    for number, record in enumerate(parse_arc(content)):
        if "skipped" in record:
            warn(f"{path}: {len(record['skipped'])} bytes belong to no record", stacklevel=1)
            continue
        date = re.sub(r"\D", "", record["date"]).ljust(14, "0")[:14]
        stamp = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"
        name = uuid5(NAMESPACE_URL, f"{path.rsplit('/', 1)[-1]} {number} {record['url']} {stamp}")
        yield f"<urn:uuid:{name}>", record["url"], record["ip"], stamp, *_payload(record["block"])


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows = [
                (path, name, url, date, len(payload), sha1(payload).hexdigest())
                for name, url, _, date, _, payload in _records(path, content)
            ]
            yield pd.DataFrame(rows, columns=["path", "record_id", "url", "date", "size", "digest"])


def _warc_record(record: tuple[str, str, str, str, bytes, bytes], original: dict[str, str] | None) -> bytes:
    """A WARC response, or a revisit without payload where there is an ``original`` to refer to."""
    name, url, ip, date, head, payload = record
    block = head if original else head + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if original else 'response'}", f"WARC-Record-ID: {name}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}", f"WARC-IP-Address: {ip}",
        f"WARC-Payload-Digest: sha1:{sha1(payload).hexdigest()}", f"WARC-Payload-Length: {len(payload)}",
    ]
    if original:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {original['record_id']}", f"WARC-Refers-To-Target-URI: {original['url']}", f"WARC-Refers-To-Date: {original['date']}",
        ]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + HEADER_END + block


def _convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content, revisits in zip(batch["path"], batch["content"], batch["revisits"], strict=True):
            originals = {} if revisits is None else {revisit["record_id"]: revisit["original"] for revisit in revisits}
            values, held = [], 0
            for record in _records(path, content):
                values.append(_warc_record(record, originals.get(record[0])))
                held += len(values[-1])
                if held > BATCH_BYTES:
                    yield pd.DataFrame({"value": values})
                    values, held = [], 0
            yield pd.DataFrame({"value": values})


def convert(spark: SparkSession, arc_folder: str, order: Column, least_repeated: int = LEAST_REPEATED) -> str:
    """Convert all ARC files of a folder; returns the new folder with the WARC files, compressed by gzip.

    Of records with the same payload of at least ``least_repeated`` bytes, the one for which
    ``order`` (an expression over ``url``, ``date`` and ``record_id``) is largest becomes the
    response and the others revisits that refer to it; all other records are responses.  Stretches
    of a file that belong to no record are left out, with a warning in the task's log.

    The archives are read twice: for an index of digests, which tells the revisits, and for the
    conversion of each file with the list of its own revisits.  Payloads never leave their file.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(arc_folder).select("path", "content")
    index = materialize(
        files.mapInPandas(_index, "path string, record_id string, url string, date string, size long, digest string"), "arc-index"
    )
    ranked = index.filter(F.col("size") >= least_repeated).select("digest", "path", "record_id", F.struct(order.alias("rank"), "record_id", "url", "date").alias("o"))
    firsts = ranked.groupBy("digest").agg(F.max("o").alias("original"), F.count("*").alias("n")).filter("n > 1")
    revisits = (
        ranked.select("digest", "path", "record_id").join(firsts, "digest").filter("record_id <> original.record_id")
        .groupBy("path").agg(F.collect_list(F.struct("record_id", F.struct("original.record_id", "original.url", "original.date").alias("original"))).alias("revisits"))
    )
    warc = files.join(revisits, "path", "left").mapInPandas(_convert, "value binary").select(F.col("value").cast("string"))
    records, size = index.agg(F.count("*"), F.sum("size")).first()
    folder = run_folder(spark, "warc")
    with shuffles_freed(spark):
        warc.write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=records_a_file(records, size)).text(folder)
    discard(index)
    return folder


def records_a_file(records: int, size: int | None) -> int:
    """How many of so many records, of ``size`` bytes together, make a file of about ``FILE_BYTES``."""
    return max(1, FILE_BYTES * records // max(1, size or 0))


def _read_warc(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in parse_warc(content):
                payload = _payload(block)[1]
                again = fields["warc-type"] == "revisit"
                rows.append((
                    fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"],
                    int(fields["warc-payload-length"]) if again else len(payload),
                    fields["warc-payload-digest"].removeprefix("sha1:") if again else sha1(payload).hexdigest(),
                    fields.get("warc-refers-to-target-uri"),
                ))
            yield pd.DataFrame(rows, columns=["record_id", "type", "url", "date", "size", "digest", "refers_to"])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder of WARC files: ids, types, URLs, and size and digest of payloads.

    Size and digest are taken from the payload itself where the record holds one, and from its
    header for revisits, with the URL of the record they refer to.
    """
    ship_package(spark)
    schema = "record_id string, type string, url string, date string, size long, digest string, refers_to string"
    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(_read_warc, schema)
