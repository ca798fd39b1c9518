"""WARC archives: writing, bringing into standard form, reading.

Some crawlers compress a whole archive as one gzip stream, in which no record
can be reached without inflating all before it.  The normaliser inflates such a
file once, from start to end, writes every record as a gzip member of its own
and an index of their places beside it.

Each task writes files of its own and returns their names, which a Parquet
manifest keeps; a repeated task writes new files, and only listed ones count.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.manifests import file_tasks
from clickflow.session import checkpoint_root
from clickflow.sources.files import filesystem, qualified

#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED = 100
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, html: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One record.  A revisit keeps the HTTP headers, with the length of the
    payload that it shares, and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(html)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + html
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", _urn(page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(block))]
    if url is not None:
        clean = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        fields.insert(2, ("WARC-Target-URI", clean))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and what follows the empty line."""
    head, _, body = block.partition(b"\r\n\r\n")
    pairs = (line.partition(": ") for line in head.decode("utf-8").split("\r\n")[1:])
    return {k.lower(): v for k, _, v in pairs}, body


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, one by one."""
    held = bytearray()
    need = 0
    for chunk in chunks:
        held += chunk
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(headers(bytes(held[:end + 4]))[0]["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def inflate(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    unzip = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            yield unzip.decompress(data)
            data = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(31)
    yield unzip.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) below ``folder``, which must be new,
    each file as one gzip stream.  Of equal payloads of at least 100 bytes the
    one with the smallest page_id is stored and the others refer to it.  A null
    html counts as an empty one, a null url is left out, and rows that repeat
    the smallest page_id are all stored."""
    spark = pages.sparkSession
    checkpoint_root(spark)
    root = qualified(spark, folder)
    raw = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", raw.alias("html"), F.sha2(raw, 256).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first").checkpoint())

    def write(batches):
        from pyspark import TaskContext
        store, base = filesystem(root)
        name, stream = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.to_pylist():
                if stream is None:
                    store.create_dir(base, recursive=True)
                    stream, gzip = store.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(1, wbits=31)
                stream.write(gzip.compress(record(
                    row["page_id"], row["url"], row["html"], row["digest"],
                    row["refers_to"], date)))
        if stream:
            stream.write(gzip.flush())
            stream.close()
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "file": name}])

    refers = F.when(F.col("first") != F.coalesce("page_id", F.col("first") - 1), F.col("first"))
    (rows.join(shared, "digest", "left")
     .select("page_id", "url", "html", "digest", refers.alias("refers_to"))
     .mapInArrow(write, "part long, file string").write.parquet(f"{root}/manifest"))


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite every archive of ``source`` below ``target``, which must be new,
    with a gzip member for each record, and write their places to a file of the
    same name that ends in ``.index``: a JSON object a line with offset, length,
    record_id and type."""
    start, end = qualified(spark, source), qualified(spark, target)

    def rewrite(batches):
        (store, base), (new_store, new_base) = filesystem(start), filesystem(end)
        for batch in batches:
            for part, name in zip(batch["part"].to_pylist(), batch["file"].to_pylist()):
                new_store.create_dir(new_base, recursive=True)
                new, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                with (store.open_input_stream(f"{base}/{name}", compression=None) as stream,
                      new_store.open_output_stream(f"{new_base}/{new}", compression=None) as out,
                      new_store.open_output_stream(f"{new_base}/{new}.index", compression=None) as index):
                    for whole in split_records(inflate(stream)):
                        member = zlib.compress(whole, 6, wbits=31)
                        out.write(member)
                        fields, _ = headers(whole[:whole.index(b"\r\n\r\n") + 4])
                        index.write(json.dumps({
                            "offset": offset, "length": len(member),
                            "record_id": fields["warc-record-id"],
                            "type": fields["warc-type"]}).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_pylist([{"part": part, "file": new}])

    (file_tasks(spark.read.parquet(f"{start}/manifest"))
     .mapInArrow(rewrite, "part long, file string").write.parquet(f"{end}/manifest"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of normalised archives, each read at its place in the index:
    page_id, url, record_type, payload (null for a revisit), payload_bytes and
    payload_digest (of the full payload) and refers_to.  A payload that does
    not match its digest is an error."""
    root = qualified(spark, folder)
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("refers_to", pa.int64())])

    def parse(member: bytes) -> dict:
        fields, block = headers(zlib.decompress(member, wbits=31))
        http, rest = headers(block[:-4])
        payload = rest if fields["warc-type"] == "response" else None
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload of {fields['warc-record-id']}")
        return {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
                "record_type": fields["warc-type"], "payload": payload,
                "payload_bytes": int(http["content-length"]), "payload_digest": digest,
                "refers_to": _page(fields.get("warc-refers-to"))}

    def read(batches):
        store, base = filesystem(root)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{base}/{name}.index", compression=None) as index:
                    places = [json.loads(line) for line in index.read().splitlines()]
                with store.open_input_file(f"{base}/{name}") as file:
                    rows, size = [], 0
                    for place in places:
                        file.seek(place["offset"])
                        rows.append(parse(file.read(place["length"])))
                        size += rows[-1]["payload_bytes"]
                        if size > CHUNK * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return (file_tasks(spark.read.parquet(f"{root}/manifest"))
            .mapInArrow(read, "page_id long, url string, record_type string, payload binary, "
                              "payload_bytes long, payload_digest string, refers_to long"))
