"""Write pages as WARC files and read them back.

Pages are sorted by id over shards whose bounds come from a fixed sample of
ids, so equal input gives equal files.  Each task writes its shards as gzip
members, one per record, starts a new file when the compressed size is
reached, and makes headers and digests anew.  A file gets its final name only
when complete, and the manifest, written last, names the files that count: a
repeated or lost task leaves nothing that a reader would take for a record.

Of records with equal payloads of at least ``min_revisit`` bytes the one with
the largest page id is kept as a response, the others refer to it.
"""

import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.functions.shipping import ship_by_value
from velotrack.llm.stored import id_bounds, range_number

ship_by_value(__name__)

FILE_BYTES = 1 << 30
SHARD_BYTES = 48 << 20
MIN_REVISIT = 1000
# Hot payloads look up their response in this many parts.
SALTS = 32
DATE = "2024-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"

MANIFEST = "file string, records long, bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or f"{PAGE_URN}{page_id}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>"}
    headers |= {
        "WARC-Block-Digest": "sha1:" + b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(stream) -> Iterator[bytes]:
    """Inflate a file member by member; a cut-off file raises."""
    inflate, parts, raw = zlib.decompressobj(31), [], b""
    while raw := raw or stream.read(1 << 20):
        parts.append(inflate.decompress(raw))
        raw = b""
        if inflate.eof:
            yield b"".join(parts)
            raw, inflate, parts = inflate.unused_data, zlib.decompressobj(31), []
    if parts:
        raise ValueError("WARC file ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(urn: str) -> int | None:
    return int(urn.strip("<>").removeprefix(PAGE_URN)) if urn.strip("<>") != PAGE_URN else None


def parse_record(member: bytes) -> dict:
    """The row of one record, its digests checked against its bytes."""
    head, rest = member.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    block = rest[: int(fields["Content-Length"])]
    if b32decode(fields["WARC-Block-Digest"][5:]) != hashlib.sha1(block).digest():
        raise ValueError(f"block of {fields['WARC-Record-ID']} does not match its digest")
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = b32decode(fields["WARC-Payload-Digest"][5:])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and digest != hashlib.sha1(payload).digest():
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": digest.hex(), "record_type": fields["WARC-Type"],
        "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None,
    }


def find_revisits(pages: DataFrame, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload another page keeps."""
    payload = F.coalesce("html", F.lit(""))
    keys = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("n"))
    keys = keys.filter(F.col("n") >= min_revisit).drop("n")
    kept = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    kept = kept.filter("n > 1").select("digest", "refers_to", salts)
    salted = keys.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    found = salted.join(kept, ["digest", "salt"]).filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    return found.filter(F.col("refers_to").isNotNull()).select("page_id", "digest", "refers_to")


def write_warc(pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT, file_bytes: int = FILE_BYTES,
               shard_bytes: int = SHARD_BYTES) -> None:
    """Write (page_id, url, html) under ``folder``, a new folder on storage that all workers reach.

    A null html is an empty payload, a null url becomes a name made of the
    page id.  Repeated rows are each written.  An empty table gives an empty
    manifest.
    """
    pages = pages.select("page_id", "url", "html")
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    bounds = id_bounds(pages, "page_id", total // shard_bytes + 1)
    none = F.lit(None).cast("string")
    # Revisit notes travel beside the pages and sort before them, so html is shuffled once.
    notes = find_revisits(pages, min_revisit).select("page_id", none.alias("url"), none.alias("html"), "digest", "refers_to")
    rows = pages.select("*", none.alias("digest"), F.lit(None).cast("long").alias("refers_to")).union(notes)
    rows = rows.withColumn("shard", range_number("page_id", bounds)).repartitionByRange(len(bounds) + 1, "shard")
    rows = rows.sortWithinPartitions("shard", "page_id", F.col("digest").isNull(), F.sha1("html"), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = name = shard = draft = None
        number = records = size = 0
        page, kept = None, {}

        def close() -> Iterator[pa.RecordBatch]:
            if out:
                out.close()
                store.move(f"{root}/{draft}", f"{root}/{name}")
                yield pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size}])

        for batch in batches:
            for i in range(batch.num_rows):
                row = {field: batch.column(field)[i].as_py() for field in batch.schema.names}
                if row["page_id"] != page:
                    page, kept = row["page_id"], {}
                if row["digest"]:
                    kept[row["digest"]] = row["refers_to"]
                    continue
                if out is None or row["shard"] != shard or size >= file_bytes:
                    yield from close()
                    number = number + 1 if row["shard"] == shard else 0
                    shard, records, size = row["shard"], 0, 0
                    name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    draft = f".{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{root}/{draft}", compression=None)
                payload = (row["html"] or "").encode()
                refers_to = kept.get(hashlib.sha1(payload).hexdigest()) if kept else None
                deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = deflate.compress(_record(page, row["url"], payload, refers_to)) + deflate.flush()
                out.write(member)
                records, size = records + 1, size + len(member)
        yield from close()

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest; a damaged record fails the read."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        kind = pa.schema([(n, pa.string() if t == "string" else pa.int64())
                          for n, t in (field.split() for field in RECORDS.split(", "))])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        rows.append(parse_record(member))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, kind)

    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(parts, "file").mapInArrow(read, RECORDS)
