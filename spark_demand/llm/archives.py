"""Web archives in ZIP packages: writing them, and reading records by range without extraction.

A package holds ``archive/data.warc.gz``, one gzip member per record, and ``indexes/index.cdx``, a
line of page id, offset and length per record.  Both are stored uncompressed, so a reader finds
them through the central directory (with its ZIP64 fields where they are needed) and then reads
any record by its place in the file.

Pages of equal content of at least ``REVISIT_BYTES`` bytes are stored once, under the largest page id;
the others become revisit records, which keep the HTTP headers only.  Missing content counts as
empty.  Of equal rows one is the response and the others revisit it; a missing page id comes before
all others.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.text import read_table, whole
from spark_demand.session import materialize, scratch_path

REVISIT_BYTES = 1000
#: Bytes of records in a package, and in one range that a reader fetches.
PACKAGE, RANGE = 1 << 30, 8 << 20
#: Tasks that share the pages of one content.
SPREAD = 32
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member of a ZIP file."""

    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_start + end - 20
    if locator >= 0 and (found := read(locator, 20)).startswith(b"PK\x06\x07"):
        length, start = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", found, 8)[0], 56), 40)
    directory, at, members = read(start, length), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64 holds, in this order, the values that overflowed
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            members[name] = (header + 30 + sum(struct.unpack("<HH", read(header + 26, 4))), packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def warc_record(page: dict, date: str) -> bytes:
    """One record: HTTP headers and, unless it is a revisit, the payload."""
    name = lambda page_id, row: f"<urn:page:{'' if page_id is None else page_id}:{row}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["response_row"] is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["page_id"], page["row"]),
        "WARC-Target-URI": quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(page["payload"])),
    }
    if revisit:
        head |= {"WARC-Refers-To": name(page["response_id"], page["response_row"]), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + (b"" if revisit else page["payload"]) + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def mark_revisits(df: DataFrame, id_column: str, url: str, html: str) -> DataFrame:
    """Pages with their digest and, for revisits, the page they repeat.

    Only digests are stored in between; ``df`` is read again for the payloads, so it must be a table
    that gives its rows in the same order each time.
    """
    payload = F.encode(whole(F.col(html)), "UTF-8")
    pages = df.select(F.col(id_column).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha1("payload"), "row": F.monotonically_increasing_id()})
    long = materialize(pages.filter(F.length("payload") >= REVISIT_BYTES).select("digest", "page_id", "row"), "digests")
    best = long.groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("response"), F.count("*").alias("n")).filter("n > 1")
    # Pages of one content may be a large part of all, so several tasks share them.
    best = best.select("digest", F.col("response.page_id").alias("response_id"), F.col("response.row").alias("response_row"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    joined = pages.withColumn("part", F.pmod("row", F.lit(SPREAD)).cast("int")).join(best, ["digest", "part"], "left")
    repeats = F.col("response_row") != F.col("row")
    return joined.withColumns({c: F.when(repeats, F.col(c)) for c in ("response_id", "response_row")}).drop("part")


def write_archives(df: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write packages below ``folder``; returns their paths.

    Every attempt of a task writes files of its own, and only those of the attempt that succeeded
    are returned.  ``folder`` must be storage that all executors share.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (page for part in parts for page in part.astype(object).where(part.notna(), None).to_dict("records"))
        page = next(records, None)
        store, base = file_system(folder)
        while page is not None:
            name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
            store.create_dir(base)
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(DATA, "w", force_zip64=True) as member:
                    while page is not None and at < PACKAGE:
                        data = gzip.compress(warc_record(page, date), 6, mtime=0)
                        member.write(data)
                        index.append(f"{page['page_id']} {at} {len(data)}\n")
                        at, page = at + len(data), next(records, None)
                package.writestr(INDEX, "".join(index))
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    marked = mark_revisits(df, id_column, url, html).select("page_id", "url", "payload", "digest", "row", "response_id", "response_row")
    # Ids travel as text: pandas would turn whole numbers with gaps into floating point.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "row", "response_id", "response_row")}
    return materialize(marked.withColumns(ids).mapInPandas(written, "path string"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages at ``path``, its payload checked against its digest."""

    def located(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for part in parts for p in part["path"]):
            store, name = file_system(path)
            with store.open_input_file(name) as file:
                members = stored_members(file, file.size())
                file.seek(members[INDEX][0])
                lengths = [int(line.rsplit(b" ", 1)[1]) for line in file.read(members[INDEX][1]).splitlines()]
            ranges, start, in_range = [], members[DATA][0], 0
            for length in lengths:
                if not ranges or in_range >= RANGE:
                    ranges.append((path, start, []))
                    in_range = 0
                ranges[-1][2].append(length)
                in_range += length
                start += length
            yield pd.DataFrame(ranges, columns=["path", "start", "lengths"])

    def parsed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda name: name.split(":")[2] or None
        for path, start, lengths in (r for part in parts for r in part.itertuples(index=False)):
            store, name = file_system(path)
            with store.open_input_file(name) as file:
                file.seek(start)
                data, at, rows = file.read(int(sum(lengths))), 0, []
            for length in lengths:
                warc, http, payload = parse_record(gzip.decompress(data[at : at + length]))
                at += length
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if warc["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {path}")
                target = warc.get("WARC-Refers-To")
                rows.append((number(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest, warc["WARC-Type"], number(target) if target else None))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    ranges = packages.mapInPandas(located, "path string, start long, lengths array<long>")
    as_text = RECORDS.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    records = ranges.repartition("path", "start").mapInPandas(parsed, as_text)
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records that are read back."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "archives")))
