"""Write pages to dictionary-compressed WARC archives, and read them back.

An archive starts with a skippable frame that holds a Zstandard dictionary,
trained on the archive's own first records. Every record is a frame of its own,
compressed with that dictionary. So records can be read one by one, and small
ones still compress well. A payload that another page already has is not
stored again; the record then is a revisit that refers to the page.

Tasks write their archives straight to the shared folder, under names that no
other attempt uses, and return them as rows. Only archives of finished tasks
are in the written list, so what a lost executor left is never read.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinsight.config import run_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 256 << 20
SHORTEST_REVISITED = 100
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path there."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def record_bytes(page: dict, date: str) -> bytes:
    """A page as a WARC record: response, or revisit without its payload."""
    payload = page["payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    body = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def dictionary(samples: list[bytes]):
    """A Zstandard dictionary from records; too few for training serve as one as they are."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:])


class Archive:
    """One archive being written."""

    def __init__(self, fs: pyarrow.fs.FileSystem, path: str, samples: list[bytes]):
        import zstandard

        trained = dictionary(samples)
        raw = trained.as_bytes()
        self.path, self.records = path, 0
        self.out = fs.open_output_stream(path)
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
        self.compressor = zstandard.ZstdCompressor(dict_data=trained)
        for record in samples:
            self.add(record)

    def add(self, record: bytes) -> None:
        self.out.write(self.compressor.compress(record))
        self.records += 1


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``, the page that already has the payload."""
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (
        known.where(F.octet_length("payload") >= SHORTEST_REVISITED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_pages"))
        .where((F.col("_pages") > 1) & F.col("_first").isNotNull())
        .drop("_pages")
    )
    again = ~F.col("page_id").eqNullSafe(F.col("_first"))
    return known.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(again, F.col("_first")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into archives below ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html`` (NULL: empty). Of pages
    with equal payloads of at least SHORTEST_REVISITED bytes the one with the
    smallest id is a response, as are repeated rows of it, and the others are
    revisits. Returns the stored list of archives: ``path``, ``records``.
    An empty table gives an empty list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)
        task = TaskContext.get()
        archive, samples, held, made = None, [], 0, 0

        def opened() -> Archive:
            nonlocal made
            made += 1
            fs.create_dir(root, recursive=True)
            return Archive(fs, f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}-{made:04d}.warc.zst", samples)

        def closed(done: Archive) -> pa.RecordBatch:
            done.out.close()
            return pa.RecordBatch.from_pydict({"path": [done.path], "records": [done.records]})

        for batch in batches:
            for i in range(batch.num_rows):
                record = record_bytes({name: batch.column(name)[i].as_py() for name in batch.schema.names}, date)
                if archive:
                    archive.add(record)
                    if archive.out.tell() > ARCHIVE_BYTES:
                        yield closed(archive)
                        archive, samples, held = None, [], 0
                else:
                    samples.append(record)
                    held += len(record)
                    if held > SAMPLE_BYTES:
                        archive, samples = opened(), []
        if archive or samples:
            yield closed(archive or opened())

    written = with_revisits(pages).mapInArrow(run, "path string, records bigint")
    written.write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of every record of one archive."""
    import zstandard

    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no leading dictionary")
    trained = zstandard.ZstdCompressionDict(source.read(size))
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(source, read_across_frames=True), 1 << 20)
    while text.readline():
        head = {}
        while (line := text.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            head[name] = value
        yield head, text.read(int(head["Content-Length"]))
        text.read(4)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read listed archives; one row per record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. Digests of stored payloads are worked
    out anew; those of revisits are the recorded ones.
    """
    page = lambda urn: int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:>" else None

    def row(head: dict[str, str], body: bytes) -> tuple:
        http, _, payload = body.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        stored = head["WARC-Type"] == "response"
        digest = hashlib.sha256(payload).hexdigest() if stored else head["WARC-Payload-Digest"].removeprefix("sha256:")
        return page(head["WARC-Record-ID"]), len(payload) if stored else size, digest, head["WARC-Type"], page(head.get("WARC-Refers-To"))

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = file_system(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with fs.open_input_stream(path) as source:
                    for head, body in records(source):
                        rows.append(row(head, body))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    spread = archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.select("path").mapInArrow(
        run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages below the session's shared folder and return what the archives hold."""
    folder = run_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)
