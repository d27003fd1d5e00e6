"""Web pages as Zstandard-compressed WARC archives: writing and reading.

An archive (``.warc.zst``) starts with a skippable frame that holds the
compression dictionary; each record is a frame of its own. A page whose
payload another page already has is written as a revisit of that page.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.llm.files import locate, write_whole
from clinmorph.sources.raw import table_path
from clinmorph.sources.sinks import child_names, materialize_table, new_work_dir

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
#: A dictionary is fitted on the first records of each archive, up to this many bytes.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
READ_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """A frame, header or length in an archive is not as it should be."""


def _record(page: dict, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header, with the payload's length, but no payload."""
    revisit = page["revisit"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    uri = re.sub(rb"[^\x21-\x7e]", lambda m: b"%%%02X" % m.group()[0], (page["url"] or "urn:unknown").encode())
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if revisit else b"response"), f"WARC-Record-ID: {name(page['id'])}".encode(),
            f"WARC-Date: {date}".encode(), b"WARC-Target-URI: " + uri,
            b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(page["digest"])),
            b"Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}".encode()]
    if revisit:
        head += [f"WARC-Refers-To: {name(page['first'])}".encode(), f"WARC-Profile: {PROFILE}".encode()]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few or too uniform records: their own start serves as one
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES].ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[tuple[bytes, int]]:
    """Whole archives of about ``archive_bytes``, with their numbers of records."""
    more = True
    while more:
        sample, held = [], 0
        for record in records:
            sample.append(record)
            held += len(record)
            if held >= SAMPLE_BYTES:
                break
        if not sample:
            return
        dictionary = _dictionary(sample)
        stored = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        frames = [struct.pack("<II", DICTIONARY_FRAME, len(stored)), stored]
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        frames += map(compressor.compress, sample)
        size = sum(map(len, frames))
        more = held >= SAMPLE_BYTES
        while more and size < archive_bytes:
            record = next(records, None)
            if record is None:
                more = False
            else:
                frames.append(compressor.compress(record))
                size += len(frames[-1])
        yield b"".join(frames), len(frames) - 2


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Plans one record per page, payload the page's HTML in UTF-8; returns ``(archive, records)`` once run.

    Only the archives that it names belong to the result: a task that ran twice may leave others in the folder.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the
    one with the largest id holds the payload and the others revisit it (rows
    that repeat that id hold it too). NULL HTML is an empty payload. Other
    columns are not read.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    shared = shared.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy(F.sha1("payload").alias("__digest")).agg(
        F.max("id").alias("first"))
    rows = rows.join(shared, rows["digest"] == shared["__digest"], "left").drop("__digest").withColumn(
        "revisit", F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        pages = (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
        for n, (archive, records) in enumerate(_archives((_record(p, date) for p in pages), archive_bytes)):
            name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{n:04d}.warc.zst"
            write_whole(f"{folder}/{name}", task.taskAttemptId(), archive)
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([records], pa.int64())})

    return rows.mapInArrow(written, "archive string, records long")


def _frames(source) -> Iterator[bytes]:
    """Contents of an archive's frames one by one, read in small parts."""
    held = b""

    def fill(n: int) -> bytes:
        nonlocal held
        while len(held) < n and (more := source.read(max(READ_BYTES, n - len(held)))):
            held += more
        return held

    decompressor, first = zstandard.ZstdDecompressor(), True
    while fill(8):
        if len(held) < 8:
            raise DamagedArchive("it ends inside a frame's header")
        magic, size = struct.unpack("<II", held[:8])
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if len(fill(8 + size)) < 8 + size:
                raise DamagedArchive("it ends inside a skippable frame")
            content, held = held[8:8 + size], held[8 + size:]
            if magic == DICTIONARY_FRAME and first:
                content = zstandard.ZstdDecompressor().decompress(content) if content[:4] == ZSTD_FRAME else content
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            first = False
            continue
        if held[:4] != ZSTD_FRAME:
            raise DamagedArchive("a frame has an unknown type")
        first, frame, parts = False, decompressor.decompressobj(), []
        while not frame.eof:
            if not fill(1):
                raise DamagedArchive("it ends inside a frame")
            try:
                parts.append(frame.decompress(held))
            except zstandard.ZstdError as error:
                raise DamagedArchive(f"a frame cannot be decoded: {error}") from error
            held = b""
        held = frame.unused_data
        yield b"".join(parts)


def _headers(head: bytes, first: bytes) -> dict[str, str]:
    lines = head.split(b"\r\n")
    if not lines[0].startswith(first):
        raise DamagedArchive(f"a record starts with {lines[0][:40]!r}")
    pairs = [line.decode("utf-8").partition(":") for line in lines[1:]]
    if not all(colon for _, colon, _ in pairs):
        raise DamagedArchive("a header has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(record: bytes) -> dict:
    """A record's fields, after its headers, lengths and digest have been checked."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing or not blank:
        raise DamagedArchive(f"a record lacks {sorted(missing) or 'the end of its header'}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise DamagedArchive(f"{fields['warc-record-id']} has {len(rest) - 4} bytes, not {fields['content-length']}")
    kind, payload, length = fields["warc-type"], rest[:-4], None
    if kind in ("response", "revisit") and fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        length = _headers(head, b"HTTP/").get("content-length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if len(digest) == 32 else None
    if kind != "revisit":
        if length is not None and int(length) != len(payload) or digest and hashlib.sha1(payload).hexdigest() != digest:
            raise DamagedArchive(f"{fields['warc-record-id']}: the payload is not the one that was written")
        length = len(payload)
    return {"record_id": fields["warc-record-id"], "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest,
            "payload_bytes": None if length is None else int(length), "payload": None if kind == "revisit" else payload}


def read_archives(spark: SparkSession, folder: str, listed: DataFrame | None = None) -> DataFrame:
    """One row per record of every ``.warc.zst`` file in ``folder``, or of those that ``listed(archive)`` names: ``record_id``, ``record_type``,
    ``target_uri``, ``refers_to``, ``payload_digest`` (SHA-1, hexadecimal), ``payload_bytes`` and
    ``payload`` (NULL for revisits).

    Archives are read record by record, so a task holds one record at a time.
    A damaged frame, header, length or digest stops the job with the file's
    name; an archive without records, or a folder that is missing or has no archives, gives none.
    """
    columns = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, "
               "payload binary")
    if not child_names(spark, folder):
        return spark.createDataFrame([], columns)
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path")
    if listed is not None:
        files = files.join(listed.select("archive"), F.element_at(F.split("path", "/"), -1) == F.col("archive"), "left_semi")
    files = files.repartition("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, at = locate(path)
            rows, held = [], 0
            with store.open_input_stream(at, compression=None) as source:
                try:
                    for record in _frames(source):
                        rows.append(_parsed(record))
                        held += len(record)
                        if held >= SAMPLE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                except DamagedArchive as error:
                    raise DamagedArchive(f"{path}: {error}") from error
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, columns)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every crawled page and returns the archives' index, as read back from them."""
    work = new_work_dir(spark, "warc")
    listed = materialize_table(write_archives(spark.read.parquet(table_path(source_dir, "pages")), f"{work}/archives"), f"{work}/list")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d*)>$", 1).try_cast("long")
    return read_archives(spark, f"{work}/archives", listed).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
