"""Read the export bucket: object listing and ZIP members.

The bucket is a table of objects ``(key, size, last_modified, etag,
content)``.  Listing never touches ``content``, so the column is pruned from
the scan.  ZIP work runs in executors through ``mapInArrow``: each task opens
the archives of its own input split with :mod:`zipfile`, and emits bounded
Arrow batches, so no archive passes through the driver.  Keep
``spark.sql.execution.arrow.maxBytesPerBatch`` modest (for example 256 MB) so
that an input batch holds only a few archives.
"""

import io
import lzma
import re
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrack.functions.names import SATELLITE_TAG, basename, strip_zip
from velotrack.functions.shipping import ship_by_value

ship_by_value(__name__)

# Bytes of a block of text when a member is inflated; its last line may go beyond.
BLOCK_BYTES = 1 << 20

INSPECTION_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("content_bytes", T.LongType()),
        T.StructField(
            "entries",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("member", T.StringType()),
                        T.StructField("uncompressed_size", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TEXTS_SCHEMA = "key string, line_no long, text string"


def bucket_files(spark: SparkSession, folder: str, keys: list[str] | None = None) -> DataFrame:
    """The objects stored as files under ``folder``; a key is the path below it.

    With ``keys``, only those files are opened; a filter on the key would read every file's content first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        folder if keys is None else [f"{root}/" + re.sub(r"([\\\[\]{}*?])", r"\\\1", key) for key in keys])
    return files.select(
        F.substring("path", len(root) + 2, 1 << 30).alias("key"), F.col("length").alias("size"),
        F.to_utc_timestamp("modificationTime", F.current_timezone()).cast("timestamp_ntz").alias("last_modified"),
        "content")


def listing(archives: DataFrame) -> DataFrame:
    """key, size, last_modified of every object; content is not read."""
    return archives.select("key", "size", "last_modified")


def key_filter(archives: DataFrame, year: str) -> DataFrame:
    """Keys containing the year text and not the satellite tag."""
    key = F.col("key")
    return archives.select("key").filter(key.contains(str(year)) & ~key.contains(SATELLITE_TAG))


# What a damaged or unsupported archive raises while it is read.
ZIP_ERRORS = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, OSError, EOFError,
              ValueError, NotImplementedError, RuntimeError)


def _check_zip(data: bytes) -> tuple[bool, list[tuple[str, int]] | None]:
    """Open a ZIP and inflate every member, verifying its CRC."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            if zf.testzip() is not None:
                return False, None
            return True, [(i.filename, i.file_size) for i in zf.infolist()]
    except ZIP_ERRORS:
        return False, None


def _inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_pylist()
        contents = batch.column("content")
        out_key, out_ok, out_len, out_entries = [], [], [], []
        for i, key in enumerate(keys):
            data = contents[i].as_py()
            ok, entries = _check_zip(data)
            out_key.append(key)
            out_ok.append(ok)
            out_len.append(len(data))
            out_entries.append(
                None if entries is None
                else [{"member": m, "uncompressed_size": s} for m, s in entries]
            )
        yield pa.RecordBatch.from_pydict(
            {"key": out_key, "readable": out_ok, "content_bytes": out_len, "entries": out_entries},
            schema=pa.schema(
                [
                    ("key", pa.string()),
                    ("readable", pa.bool_()),
                    ("content_bytes", pa.int64()),
                    ("entries", pa.list_(pa.struct([("member", pa.string()),
                                                    ("uncompressed_size", pa.int64())]))),
                ]
            ),
        )


def zip_objects(archives: DataFrame) -> DataFrame:
    """Objects whose key ends with '.zip'."""
    return archives.filter(F.col("key").endswith(".zip"))


def spread(zips: DataFrame) -> DataFrame:
    """Deal archives out by key, so that inflating them uses every core
    however few files the bucket table is stored in."""
    return zips.repartition("key")


def inspect_archives(archives: DataFrame) -> DataFrame:
    """(key, readable, content_bytes, entries) for every '.zip' object.

    ``readable`` is true when the bytes form a complete ZIP whose members all
    inflate with a correct checksum; ``entries`` lists members and sizes.
    """
    zips = spread(zip_objects(archives).select("key", "content"))
    return zips.mapInArrow(_inspect_batches, INSPECTION_SCHEMA)


def integrity(archives: DataFrame) -> DataFrame:
    """Per '.zip' object: readable, member count, expected member present,
    and whether the stored size equals the content length."""
    inspected = inspect_archives(archives)
    sizes = zip_objects(archives).select("key", "size")
    expected = strip_zip(basename(F.col("key")))
    has_member = F.exists(F.col("entries"), lambda e: e["member"] == expected)
    return inspected.join(sizes, "key").select(
        "key",
        "readable",
        F.when(F.col("readable"), F.size("entries")).cast("int").alias("members"),
        (F.col("readable") & F.coalesce(has_member, F.lit(False))).alias("has_member"),
        (F.col("size") == F.col("content_bytes")).alias("size_matches"),
    )


def members(archives: DataFrame) -> DataFrame:
    """One row per member of every readable ZIP, with ``kept`` marking the
    trip CSV to load (named like the key's basename without '.zip', and not
    starting with '__')."""
    inspected = inspect_archives(archives).filter("readable")
    expected = strip_zip(basename(F.col("key")))
    exploded = inspected.select("key", F.explode("entries").alias("e"))
    return exploded.select(
        "key",
        F.col("e.member").alias("member"),
        F.col("e.uncompressed_size").alias("uncompressed_size"),
        (~F.col("e.member").startswith("__") & (F.col("e.member") == expected)).alias("kept"),
    )


def _whole_lines(member: io.BufferedIOBase) -> Iterator[bytes]:
    """The bytes of a member in blocks that end where a line ends."""
    reader = io.BufferedReader(member, BLOCK_BYTES)
    while block := reader.read(BLOCK_BYTES):
        yield block + reader.readline()


def _text_batches(key: str, blocks: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    first = 1
    for block in blocks:
        yield _text_batch(key, first, block.removesuffix(b"\n").decode("utf-8", errors="replace"))
        first += block.count(b"\n")


_TEXTS_ARROW = pa.schema([("key", pa.string()), ("line_no", pa.int64()), ("text", pa.string())])


def _text_batch(key: str, line_no: int, text: str | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": [key], "line_no": [line_no], "text": [text]}, schema=_TEXTS_ARROW)


def _lines(texts: DataFrame) -> DataFrame:
    """The lines (key, line_no, line) of blocks of text, each numbered as its first line.

    Blocks are dealt out first: one task inflates an archive, but all share the
    work on its lines.  The text numbered 0 is no part of a member and stays whole.
    """
    dealt = texts.repartition("key", "line_no")
    lines = F.when(F.col("line_no") == 0, F.array("text")).otherwise(F.split("text", "\n", -1))
    return dealt.select("key", F.col("line_no").alias("first"), F.posexplode(lines).alias("after", "line")).select(
        "key", (F.col("first") + F.col("after")).alias("line_no"), "line")


def _wanted_member(key: str) -> str:
    return key.rsplit("/", 1)[-1].removesuffix(".zip")


def _expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, content in zip(batch.column("key").to_pylist(), batch.column("content")):
            data = content.as_py()
            ok, entries = _check_zip(data)
            wanted = _wanted_member(key)
            if not ok or wanted.startswith("__") or wanted not in [m for m, _ in entries]:
                continue
            with zipfile.ZipFile(io.BytesIO(data)) as zf, zf.open(wanted) as member:
                yield from _text_batches(key, _whole_lines(member))


def _copied(blocks: Iterator[bytes], out: pa.NativeFile) -> Iterator[bytes]:
    for block in blocks:
        out.write(block)
        yield block


def _unpack_batches(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for key, content in zip(batch.column("key").to_pylist(), batch.column("content")):
                problem, wanted, draft = None, _wanted_member(key), None
                place = f"{root}/{key.rpartition('/')[0]}"
                try:
                    with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                        for name in dict.fromkeys(zf.namelist()):
                            with zf.open(name) as member:
                                if name == wanted:
                                    store.create_dir(place, recursive=True)
                                    draft = f"{place}/.{wanted}.{uuid.uuid4().hex}"
                                    with store.open_output_stream(draft, compression=None) as out:
                                        yield from _text_batches(key, _copied(_whole_lines(member), out))
                                else:
                                    while member.read(1 << 20):
                                        pass
                        if draft is None:
                            problem = "no member " + wanted
                except ZIP_ERRORS as error:
                    problem = str(error) or type(error).__name__
                if draft and problem:
                    store.delete_file(draft)
                elif draft:
                    store.move(draft, f"{place}/{wanted}")
                yield _text_batch(key, 0, problem)
    return unpack


def expand_members(archives: DataFrame) -> DataFrame:
    """Physical lines (key, line_no, line) of the kept member of every
    readable ZIP.  Lines are split on LF only; a CR or byte-order mark stays
    in the text; the empty text after a final LF is not a line.  Junk
    members are never inflated into lines.
    """
    zips = spread(zip_objects(archives).select("key", "content"))
    return _lines(zips.mapInArrow(_expand_batches, TEXTS_SCHEMA))


def unpack_members(archives: DataFrame, folder: str) -> DataFrame:
    """As ``expand_members``, inflating every archive once.

    The wanted member is also written as a file, byte for byte, to
    ``<folder>/<area>/<member>``; it gets that name only when complete.

    Each archive also gives a row with line_no 0 whose line is null when all
    its members had correct checksums and the wanted one was there, else what
    was wrong; the lines of such an archive must not be used.
    """
    zips = spread(zip_objects(archives).select("key", "content"))
    return _lines(zips.mapInArrow(_unpack_batches(folder), TEXTS_SCHEMA))


# Reference SQL (DuckDB dialect) over an ``archives`` table, year 2024.
LISTING_SQL = "select key, size, last_modified from archives"

KEY_FILTER_2024_SQL = "select key from archives where contains(key, '2024') and not contains(key, 'JC')"

KEY_COUNT_2024_SQL = f"select count(*) as archive_count from ({KEY_FILTER_2024_SQL})"
