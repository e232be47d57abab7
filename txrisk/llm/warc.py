"""Web pages written to WARC 1.1 archives and read back without an index.

Writing: payloads that repeat (same SHA-256, ``least_repeat`` bytes or more) are
stored once; the page with the smallest id keeps the response, the others point
to it. Every record is one gzip member by default, as crawl archives are.

Reading (boundary-chain verification): tasks scan byte ranges for anything that
looks like the start of a record and emit its offset with the offset where its
declared length ends. Only a chain that begins at the file's start can be real,
so pointer jumping from there keeps the reachable records and rejects starts
that merely occur inside a payload. A chain that ends before the file does means
a damaged archive and raises an error.

Rows: a NULL html is an empty payload, a NULL url has no target header, and pages
without an id are written as responses that nothing refers to. Repeated rows are
written each, and so is every text of pages that share an id. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.storage import SENT_IDS, fresh_name, materialize, open_folder
from txrisk.session import new_run_folder

FILE_BYTES = 64 << 20
RANGE_BYTES = 16 << 20
_PIECE = 1 << 16
_STARTS = {False: re.compile(rb"WARC/1\.[01]\r\n"), True: re.compile(rb"\x1f\x8b\x08")}
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    """One record; a revisit keeps the HTTP headers, which tell the payload's length."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    body = http if page["refers_to"] is not None else http + (page["payload"] or b"")
    name = f"urn:page:{page['page_id']}" if page["page_id"] is not None else f"urn:uuid:{uuid.uuid4()}"
    head = {"WARC-Type": "response" if page["refers_to"] is None else "revisit", "WARC-Record-ID": f"<{name}>",
            "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", page["url"]) if page["url"] else None,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if page["refers_to"] is not None else None,
            "WARC-Profile": _PROFILE if page["refers_to"] is not None else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_repeat: int = 100, packed: bool = True,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url, html to archives in ``folder``; return their manifest: name, bytes."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    repeated = materialize(pages.where((F.col("payload_bytes") >= least_repeat) & F.col("page_id").isNotNull())
                           .groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                           .where("last > first").drop("last"), "repeated-payloads")
    if repeated.count() <= SENT_IDS:
        repeated = F.broadcast(repeated)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name = out = None
        for batch in batches:
            for page in (row for start in range(0, batch.num_rows, 64) for row in batch.slice(start, 64).to_pylist()):
                if out is None:
                    name = fresh_name("pages", ".warc.gz" if packed else ".warc")
                    out, size = system.open_output_stream(f"{path}/{name}", compression=None), 0
                data = _record(page, date)
                if packed:
                    packer = zlib.compressobj(4, wbits=31)
                    data = packer.compress(data) + packer.flush()
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "bytes": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "bytes": [size]})

    marked = pages.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).drop("first")
    return materialize(marked.mapInArrow(write, "name string, bytes long"), "archive-manifest")


def _head(file, at: int, packed: bool) -> tuple[bytes, int] | None:
    """Headers of a record that starts at ``at`` and the offset after it, if it is one."""
    if packed:
        unpack, head = zlib.decompressobj(wbits=31), b""
        while not unpack.eof:
            piece = file.read_at(_PIECE, at)
            if not piece:
                return None
            try:
                text = unpack.decompress(piece)
            except zlib.error:
                return None
            head += text if b"\r\n\r\n" not in head else b""
            at += len(piece) - len(unpack.unused_data)
        return (head.partition(b"\r\n\r\n")[0], at) if _STARTS[False].match(head) else None
    head, found = b"", -1
    while found < 0:
        piece = file.read_at(_PIECE, at + len(head))
        head += piece
        found = head.find(b"\r\n\r\n")
        if found < 0 and not piece:
            return None
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head[:found])
    return (head[:found], at + found + 8 + int(length[1])) if length else None


def _tasks(manifest: DataFrame) -> int:
    """Enough tasks for all cores and for one range each; places in files are too small to tell their work."""
    total = manifest.agg(F.sum("bytes")).first()[0] or 0
    return max(total // RANGE_BYTES + 1, manifest.sparkSession.sparkContext.defaultParallelism)


def record_chains(manifest: DataFrame, folder: str, packed: bool) -> DataFrame:
    """name, at, next: the real records of each archive, in order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{path}/{part['name']}") as file:
                data = file.read_at(RANGE_BYTES + 16, part["start"])
                starts = [part["start"] + m.start() for m in _STARTS[packed].finditer(data) if m.start() < RANGE_BYTES]
                heads = [(at, _head(file, at, packed)) for at in starts]
            found = [(at, head[1]) for at, head in heads if head]
            yield pa.RecordBatch.from_pydict({
                "name": [part["name"]] * len(found), "bytes": [part["bytes"]] * len(found),
                "at": [at for at, _ in found], "next": [after for _, after in found]}, schema)

    def chain(starts: pa.Table) -> pa.Table:
        starts = starts.sort_by("at")
        at, after = starts["at"].to_numpy(), starts["next"].to_numpy()
        # Each start points to the start where it ends; the last place stands for "none".
        jump = np.searchsorted(at, after)
        jump = np.append(np.where(np.append(at, -1)[jump] == after, jump, len(at)), len(at))
        reached = np.zeros(len(at) + 1, bool)
        reached[0] = at[0] == 0
        while not reached[jump[reached]].all():
            reached[jump[reached]] = True
            jump = jump[jump]
        real = np.flatnonzero(reached[:-1])
        if not len(real) or after[real[-1]] != starts["bytes"][0].as_py():
            raise ValueError(f"{starts['name'][0]}: the chain of records breaks before the end of the file")
        return starts.take(real).select(["name", "at", "next"])

    schema = pa.schema([("name", pa.string()), ("bytes", pa.int64()), ("at", pa.int64()), ("next", pa.int64())])
    ranges = (manifest.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(RANGE_BYTES))))
              .repartition(_tasks(manifest), "name", "start"))
    return (ranges.mapInArrow(scan, "name string, bytes long, at long, next long")
            .groupBy("name").applyInArrow(chain, "name string, at long, next long"))


def read_archives(manifest: DataFrame, folder: str, packed: bool = True, with_payload: bool = True) -> DataFrame:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and, if
    wanted, payload (NULL for revisits) of every record in the archives."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name = file = None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(start, 256).to_pylist():
                    if row["name"] != name:
                        name, file = row["name"], system.open_input_file(f"{path}/{row['name']}")
                    data = file.read_at(row["next"] - row["at"], row["at"])
                    head, _, body = (zlib.decompress(data, wbits=31) if packed else data).partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    http, _, payload = body[:-4].partition(b"\r\n\r\n")
                    own, other = (re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, ""))
                                  for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    told = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    response = fields["WARC-Type"] == "response"
                    if response and hashlib.sha256(payload).hexdigest() != told:
                        raise ValueError(f"{row['name']}: the payload at {row['at']} does not match its digest")
                    rows.append({"page_id": int(own[1]) if own else None, "url": fields.get("WARC-Target-URI"),
                                 "record_type": fields["WARC-Type"], "refers_to": int(other[1]) if other else None,
                                 "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                                 "payload_digest": told, "payload": payload if response and with_payload else None})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    places = record_chains(manifest, folder, packed)
    places = places.repartition(_tasks(manifest), "name", F.expr(f"at div {RANGE_BYTES}")).sortWithinPartitions("name", "at")
    records = places.mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
    return records if with_payload else records.drop("payload")


def archived_pages(pages: DataFrame, packed: bool = True, with_payload: bool = True) -> DataFrame:
    """Write ``pages`` to archives in a fresh folder and read them back."""
    folder = new_run_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder, packed=packed), folder, packed, with_payload)
