"""WARC archives of web pages: written, normalised and read back by record.

Crawls are often delivered as one gzip stream per file, which can only be read
from its beginning. The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own, and writes an index of the members' places
beside the archive, so that later reads fetch single records.

Archives lie in a shared folder that executors reach through ``pyarrow.fs``
(local and network mounts, HDFS, S3, GCS). Each attempt of a task writes files
of its own name, and only those that a finished task returns are read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiora.llm.tables import broadcast_if_small, small_slices, written
from audiora.session import new_run_dir, shared_dir

GZIP = 31  # zlib's window size for streams with a gzip header
CHUNK = 1 << 20
# A new archive is begun after so many bytes of records.
ARCHIVE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SUFFIX = ".index"
RECORDS = "record_id long, record_type string, refers_to long, uri string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(record_id: int | None) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def build_record(page: dict, date: str) -> bytes:
    """A response with the page's payload, or a revisit that only names the response with the same payload."""
    payload = (page["payload"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["uri"] is None else quote(page["uri"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": _urn(page["refers_to"]) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_headers(data: bytes) -> dict[str, str]:
    """Header fields by their lower-case name; the first line is left out."""
    fields = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_record(data: bytes) -> dict:
    """The parts of one record; digest and size of a payload are those of its bytes, of a revisit those it states."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = read_headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": _number(fields["warc-record-id"]),
        "record_type": fields["warc-type"],
        "refers_to": _number(fields.get("warc-refers-to")),
        "uri": fields.get("warc-target-uri"),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload_bytes": int(read_headers(http)["content-length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def inflated(source, chunk: int = CHUNK) -> Iterator[bytes]:
    """The content of a gzip file, whether it is one member or many, in pieces of bounded size."""
    inflate = zlib.decompressobj(GZIP)
    while data := source.read(chunk):
        while data:
            yield inflate.decompress(data, chunk)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data = inflate.unused_data
                inflate = zlib.decompressobj(GZIP)
    if rest := inflate.flush():
        yield rest


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from a stream of pieces; one record at a time is held."""
    held = bytearray()
    pieces = iter(pieces)

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        seen = 0
        while (end := held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                raise ValueError("the archive ends within a record's headers")
        size = end + 4 + int(read_headers(bytes(held[:end]))["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends within a record")
        yield bytes(held[:size])
        del held[:size]


def with_revisits(pages: DataFrame, record_id: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for all but the last of the rows with one payload, by id, the id of that last row.

    Payloads under ``min_bytes`` are not compared. Texts are compared by their
    SHA-1 and length, and stay where they are if the list of revisits is small.
    """
    text = F.coalesce(payload, F.lit(""))
    hashed = pages.filter(F.octet_length(text) >= min_bytes).select(
        F.col(record_id).alias("_id"), F.unhex(F.sha1(text.cast("binary"))).alias("_digest"), F.octet_length(text).alias("_size")
    )
    hashed = written(hashed.filter("_id is not null"), "warc-digests")
    lasts = hashed.groupBy(F.col("_digest").alias("_same"), F.col("_size").alias("_long")).agg(F.max("_id").alias("_last"))
    found = hashed.join(lasts, (F.col("_digest") == F.col("_same")) & (F.col("_size") == F.col("_long"))).filter("_id < _last")
    revisits = written(found.select(F.col("_id").alias("_revisit"), F.col("_last").alias("refers_to")).distinct(), "warc-revisits")
    return pages.drop("refers_to").join(broadcast_if_small(revisits, 2), F.col(record_id) == F.col("_revisit"), "left").drop("_revisit")


def _opened(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder, given as a path or a URI, and its path there."""
    return pyarrow.fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (pyarrow.fs.LocalFileSystem(), folder)


def write_archives(pages: DataFrame, record_id: str, uri: str, payload: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages as WARC archives of one gzip stream each: (archive, records).

    Rows of which ``refers_to`` is not null become revisits, all others
    responses. A null payload is written as an empty one, a null uri is left out.
    """
    folder = new_run_dir(pages.sparkSession, "warc-streams")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _opened(folder)
        store.create_dir(base)
        target, size, count, name = None, 0, 0, ""

        def close() -> pa.RecordBatch:
            target.write(deflate.flush())
            target.close()
            return pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})

        for batch in small_slices(batches):
            for page in batch.to_pylist():
                if target is None:
                    name, size, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    target, deflate = store.open_output_stream(name, compression=None), zlib.compressobj(6, zlib.DEFLATED, GZIP)
                record = build_record(page, date)
                target.write(deflate.compress(record))
                size, count = size + len(record), count + 1
                if size >= ARCHIVE_BYTES:
                    yield close()
                    target = None
        if target is not None:
            yield close()

    rows = pages.select(F.col(record_id).cast("long").alias("record_id"), F.col(uri).alias("uri"), F.col(payload).alias("payload"), "refers_to")
    return written(rows.mapInArrow(write, "archive string, records long"), "warc-list")


def _one_each(archives: DataFrame) -> DataFrame:
    """The archives dealt out evenly; there is one row for each file."""
    return archives.select("archive").repartition(max(archives.count(), 1))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own: (archive, records).

    Each archive is inflated once, as a stream, and one record at a time is
    held. Beside each new archive lies its index, a text file with a line for
    each record: its id, the member's first byte and its length.
    """
    store, _ = _opened(shared_dir(archives.sparkSession))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch["archive"].to_pylist():
                new, place, count = f"{old.removesuffix('.warc.gz')}-{uuid.uuid4().hex}.warc.gz", 0, 0
                with (
                    store.open_input_stream(old, compression=None) as source,
                    store.open_output_stream(new, compression=None) as target,
                    store.open_output_stream(new + INDEX_SUFFIX, compression=None) as index,
                ):
                    for record in split_records(inflated(source)):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        member = deflate.compress(record) + deflate.flush()
                        target.write(member)
                        fields = read_headers(record[: record.find(b"\r\n\r\n")])
                        index.write(f"{fields['warc-record-id']} {place} {len(member)}\n".encode())
                        place, count = place + len(member), count + 1
                yield pa.RecordBatch.from_pydict({"archive": [new], "records": pa.array([count], pa.int64())})

    return written(_one_each(archives).mapInArrow(rewrite, "archive string, records long"), "warc-list")


def read_records(archives: DataFrame, record_ids: list[int] | None = None, with_payload: bool = True) -> DataFrame:
    """Records of normalised archives, found by their index; all of them or those with the given ids."""
    store, _ = _opened(shared_dir(archives.sparkSession))
    wanted = None if record_ids is None else {_urn(i).encode() for i in record_ids}
    schema = pa.schema(
        [
            ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("uri", pa.string()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                with store.open_input_stream(archive + INDEX_SUFFIX, compression=None) as index:
                    lines = index.read().splitlines()
                found, size = [], 0
                with store.open_input_file(archive) as source:
                    for line in lines:
                        record_id, place, length = line.rsplit(b" ", 2)
                        if wanted is not None and record_id not in wanted:
                            continue
                        source.seek(int(place))
                        record = parse_record(zlib.decompress(source.read(int(length)), GZIP))
                        size += record["payload_bytes"] if with_payload else 64
                        found.append(record if with_payload else record | {"payload": None})
                        if size >= 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)

    return _one_each(archives).mapInArrow(read, RECORDS)
