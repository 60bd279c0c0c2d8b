"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent frames of about ``FRAME_BYTES``.  A footer
in the Zstandard seekable format lists the size of every frame, so a reader
opens one frame without the others.  An index maps each record to its archive,
frame and offset inside the frame.

The first page with a payload is a ``response`` record.  Later pages with
the same payload are ``revisit`` records, which name the first and carry no
payload.
"""

from __future__ import annotations

import base64
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import saved
from rillet.session import run_folder, ship_library
from rillet.sources import read_table

FRAME_BYTES = 1 << 20
MIN_REVISIT_BYTES = 0

# Numbers of the Zstandard seekable format.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = ("page_id bigint, record_id string, archive string, frame int, frame_start bigint, frame_bytes bigint, "
         "offset bigint, length bigint")
RECORDS = ("page_id bigint, record_id string, url string, record_type string, payload_digest string, "
           "payload_bytes bigint, refers_to bigint, payload binary")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)


def _one_line(value: object) -> str:
    """A header value without line breaks; they and ``%`` are percent-encoded."""
    return re.sub(r"[%\r\n]", lambda m: f"%{ord(m[0]):02X}", str(value))


def _response_id(sha1: str) -> str:
    """The id of the one response with this payload."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'sha1:{sha1}')}>"


def _record(page_id, url, payload: bytes | None, sha1: str, size: int, shared_payload: bool, first_id,
            date: str) -> tuple[str, bytes]:
    """A record's id and its bytes; one without a payload revisits the response that has it."""
    revisit = payload is None
    record_id = _response_id(sha1) if shared_payload and not revisit else f"<urn:uuid:{uuid.uuid4()}>"
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + (
        payload or b"")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id, "WARC-Date": date,
              "WARC-Target-URI": _one_line("about:blank" if url is None else url),
              "WARC-Payload-Digest": "sha1:" + digest, "Content-Type": "application/http; msgtype=response",
              "X-Payload-Length": size}
    if url is None:
        fields["X-No-URL"] = "true"
    if page_id is not None:
        fields["X-Page-ID"] = page_id
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _response_id(sha1)}
        if first_id is not None:
            fields["X-Refers-To-Page"] = first_id
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return record_id, b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records to one archive, frame by frame; holds one frame in memory."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES) -> None:
        self.stream, self.frame_bytes = stream, frame_bytes
        self.sizes: list[tuple[int, int]] = []
        self.frame, self.start = io.BytesIO(), 0
        self.waiting: list[tuple] = []
        self.compressor = zstandard.ZstdCompressor()

    def add(self, key: tuple, record: bytes) -> list[tuple]:
        """Returns the index rows of a frame that is now complete, as ``(*key, frame, start, bytes, offset, length)``."""
        self.waiting.append((*key, self.frame.tell(), len(record)))
        self.frame.write(record)
        return self.flush() if self.frame.tell() >= self.frame_bytes else []

    def flush(self) -> list[tuple]:
        if not self.waiting:
            return []
        data = self.compressor.compress(self.frame.getbuffer())
        self.stream.write(data)
        rows = [(*key, len(self.sizes), self.start, len(data), offset, length)
                for *key, offset, length in self.waiting]
        self.sizes.append((len(data), self.frame.tell()))
        self.start += len(data)
        self.frame, self.waiting = io.BytesIO(), []
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        footer = table + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(footer)) + footer)
        self.stream.close()


def frame_sizes(file) -> list[tuple[int, int]]:
    """Compressed and plain size of each frame, from an archive's footer."""
    size = file.size()
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - 9 - 8 * frames)
    return list(struct.iter_unpack("<II", file.read(8 * frames)))


def _parse(frame: bytes) -> Iterator[tuple]:
    """The records of a frame, in the order of ``RECORDS``."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        body = frame[end + 4:end + 4 + int(fields["Content-Length"])]
        at = end + 4 + len(body) + 4
        url = None if "X-No-URL" in fields else fields["WARC-Target-URI"]
        number = lambda name: int(fields[name]) if name in fields else None
        yield (number("X-Page-ID"), fields["WARC-Record-ID"],
               None if url is None else re.sub("%(25|0D|0A)", lambda m: chr(int(m[1], 16)), url),
               fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               number("X-Payload-Length"), number("X-Refers-To-Page"), body[body.index(b"\r\n\r\n") + 4:])


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]
    found = pd.DataFrame(rows, columns=names, dtype="object")
    return found.astype({n: "Int64" for n in ("page_id", "refers_to") if n in names})


def _planned(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """``rows`` with their payload's ``sha1``, and for revisits no payload but the ``first_id`` of its response.

    One row of each payload is its response, also among rows that are equal in all columns.
    """
    same = lambda a, b: ((F.col(f"{a}.sha1") == F.col(f"{b}.sha1")) & F.col(f"{a}.page_id").eqNullSafe(F.col(f"{b}.page_id"))
                         & F.col(f"{a}.url").eqNullSafe(F.col(f"{b}.url")))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload").cast("bigint"),
                             "shared": F.octet_length("payload") >= min_revisit_bytes})
    counted = saved(rows.where("shared").groupBy("sha1", "page_id", "url", "size").agg(F.count("*").alias("copies")), "digests")
    order = F.struct(F.col("page_id").isNull(), "page_id", F.col("url").isNull(), "url")
    first = counted.groupBy("sha1").agg(F.min(F.struct(order.alias("place"), "page_id"))["page_id"].alias("first_id"),
                                        F.min(order).alias("first"), F.sum("copies").alias("n")).where("n > 1")
    known = counted.join(first, "sha1").withColumn("is_first", order == F.col("first"))
    again = known.where("NOT is_first").select("sha1", "page_id", "url", "first_id", F.lit(True).alias("revisit"))
    columns = ["page_id", "url", "payload", "sha1", "size", "shared", "first_id", "revisit"]
    planned = (rows.alias("r").join(again.alias("a"), same("r", "a"), "left")
               .select("r.*", "first_id", F.coalesce("revisit", F.lit(False)).alias("revisit")))

    # A response whose whole row is repeated: one copy keeps the payload, and the others are made from their number.
    repeated = saved(known.where("is_first AND copies > 1"), "repeated")
    if not repeated.isEmpty():
        one = (rows.alias("r").join(repeated.alias("a"), same("r", "a"), "left_semi").groupBy("sha1", "page_id", "url")
               .agg(F.first("payload").alias("payload"), F.first("size").alias("size")))
        others = repeated.withColumn("copy", F.explode(F.sequence(F.lit(2), F.col("copies").cast("int"))))
        planned = (planned.alias("r").join(repeated.alias("a"), same("r", "a"), "left_anti").select(*columns)
                   .unionByName(one.withColumns({"shared": F.lit(True), "first_id": F.lit(None).cast("bigint"),
                                                 "revisit": F.lit(False)}).select(*columns))
                   .unionByName(others.withColumns({"shared": F.lit(True), "revisit": F.lit(True),
                                                    "payload": F.lit(None).cast("binary")}).select(*columns)))
    return planned.withColumn("payload", F.when(~F.col("revisit"), F.col("payload"))).select(*columns[:-1])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   frame_bytes: int = FRAME_BYTES, captured_at: str | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` to archives in ``folder``; returns their index.

    ``folder`` must be shared by all executors.  ``pages`` has ``page_id``, ``url``
    and ``html``; other columns are ignored.  A null ``html`` is an empty payload.
    Of all rows with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest ``page_id`` (null last) is the response and all others revisit it; of
    repeated rows, one is the response.  An empty table writes no archive.

    ``captured_at`` is the date of all records, such as ``2026-03-02T10:00:00Z``; the
    default is now.  A task that runs again writes a new file; the index names the files
    that count.
    """
    spark = pages.sparkSession
    ship_library(spark)
    date = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    planned = _planned(rows, min_revisit_bytes)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _open(folder)
        name = f"{root}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
        out = None
        for batch in batches:
            found = []
            for page, url, payload, sha1, size, shared_payload, first_id in batch.astype("object").itertuples(index=False):
                page = None if pd.isna(page) else int(page)
                first_id = None if pd.isna(first_id) else int(first_id)
                out = out or BundleWriter(system.open_output_stream(name, compression=None), frame_bytes)
                record_id, record = _record(page, url, payload, sha1, size, shared_payload, first_id, date)
                found += out.add((page, record_id, name), record)
            yield _frame(found, INDEX)
        if out:
            yield _frame(out.flush(), INDEX)
            out.close()

    return saved(planned.mapInPandas(write, INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the archives that ``index`` names, as ``RECORDS``; each frame is read by itself."""
    ship_library(index.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = _open(folder)
        for batch in batches:
            for archive, start, size in batch.itertuples(index=False):
                with system.open_input_file(archive) as file:
                    file.seek(int(start))
                    data = zstandard.ZstdDecompressor().decompress(file.read(int(size)))
                yield _frame(list(_parse(data)), RECORDS)

    # The list of frames is short and the frames are not, so the list is dealt to a fixed number of tasks.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = (index.groupBy("archive", "frame_start").agg(F.first("frame_bytes").alias("frame_bytes"))
              .repartition(tasks, "archive", "frame_start"))
    return frames.mapInPandas(read, RECORDS)


def read_record(index: DataFrame, folder: str, record_id: str) -> dict | None:
    """One record by its id, as a dictionary of ``RECORDS``, or None; only its frame is opened."""
    found = index.where(F.col("record_id") == record_id).first()
    if found is None:
        return None
    with _open(folder)[0].open_input_file(found.archive) as file:
        file.seek(found.frame_start)
        frame = zstandard.ZstdDecompressor().decompress(file.read(found.frame_bytes))
    (record,) = _parse(frame[found.offset:found.offset + found.length])
    return dict(zip((part.split()[0] for part in RECORDS.split(", ")), record))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the table ``pages`` under the shared checkpoint folder and list the records read back."""
    target = run_folder(spark, "warc")
    index = write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(index, target).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to")
