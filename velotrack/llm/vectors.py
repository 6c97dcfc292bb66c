"""Find near-duplicate vectors by cosine with int8 tile products.

Exact copies are merged first.  The distinct vectors are dealt into blocks,
and every pair of blocks is one task, so the work splits evenly whatever the
data look like.  A task gets 8-bit versions of the vectors and multiplies them;
from each vector's own rounding error follows a strict bound on the error of a
product.  Most pairs are then certain.  Those that the bound leaves open are
computed again in double precision, for which only their vectors travel in
full.  Links never leave a task as pairs: it returns the number of links per
vector and just enough of them to tell which vectors hang together.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrack.functions.shipping import ship_by_value
from velotrack.llm.components import components
from velotrack.llm.stored import written

ship_by_value(__name__)

THRESHOLD = 0.95
BLOCK_ROWS = 24_576
MIN_BLOCKS = 4
STRIP = 1024
# Exact copies look up their first row in this many parts.
SALTS = 32
LINKS = "vec_id long, links long, root long"
PLACE = "row long, open boolean, low int, high int"
FORM = StructType().add("parts", "binary").add("scale", "double").add("error", "double")


def levelled(values: np.ndarray) -> np.ndarray:
    """Rows divided by powers of two, which is exact, so that their squares stay in range."""
    return np.ldexp(values, -np.frexp(np.abs(values).max(1))[1][:, None])


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole parts within +-127, scales and error norms."""
    scale = np.abs(unit).max(1) / 127
    parts = np.rint(unit / scale[:, None])
    return parts.astype(np.int8), scale, np.linalg.norm(unit - parts * scale[:, None], axis=1)


def _quantised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the 8-bit form of every vector ``v``."""
    for batch in batches:
        sizes = batch.column("n").to_numpy()
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            values = levelled(_matrix(rows.column("v")))
            parts, scale, error = quantise(values / np.linalg.norm(values, axis=1)[:, None])
            columns = [pa.array([row.tobytes() for row in parts], pa.binary()), pa.array(scale), pa.array(error)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, "parts", "scale", "error"])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair in ``root``, where every entry names its group's smallest."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of rows of whole parts, exact: over 1024 columns they stay below 2**24."""
    slices = [left[:, k: k + 1024] @ right[:, k: k + 1024].T for k in range(0, left.shape[1], 1024)]
    return slices[0] if len(slices) == 1 else np.sum(slices, axis=0, dtype=np.float64)


@dataclass(frozen=True)
class Tile:
    """The 8-bit vectors of two blocks, the first of ``cut`` rows, or of one that meets itself."""

    parts: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    cut: int
    same: bool

    def pairs(self, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All pairs that may reach the threshold, and which of them may also miss it.

        Any tile that holds a pair judges it alike.
        """
        parts, scale, margin = self.parts.astype(np.float32), self.scale.astype(np.float32), (1 + self.error).astype(np.float32)
        for i in range(0, self.cut, STRIP):
            rows = slice(i, min(i + STRIP, self.cut))
            for j in range(i if self.same else self.cut, len(parts), STRIP):
                cols = slice(j, j + STRIP)
                product = _product(parts[rows], parts[cols])
                # |x.y - approximation| <= e_x + e_y + e_x e_y for unit vectors; 1e-4 covers single precision.
                rough = product * scale[rows, None] * scale[cols] + margin[rows, None] * margin[cols]
                a, b = np.nonzero(rough >= 1 + threshold - 1e-4)
                near = product[a, b].astype(np.float64)
                a, b = a + i, b + j
                near *= self.scale[a] * self.scale[b]
                bound = self.error[a] + self.error[b] + self.error[a] * self.error[b] + 1e-9
                kept = (near + bound >= threshold) & ((a < b) | (not self.same))
                yield a[kept], b[kept], (near - bound < threshold)[kept]


class Links:
    """Weighted links per row, and the groups that they form."""

    def __init__(self, weight: np.ndarray) -> None:
        self.weight, self.count, self.root = weight, np.zeros(weight.size, np.int64), np.arange(weight.size)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.count, a, self.weight[b])
        np.add.at(self.count, b, self.weight[a])
        join_roots(self.root, a, b)


def _tile(key: tuple, rows: pa.Table) -> tuple[pa.Table, Tile]:
    """Rows of a group (n, low, high), those of block ``low`` first, and their tile."""
    outside = rows.column("own").to_numpy() != key[1].as_py()
    rows = rows.take(pa.array(np.argsort(outside, kind="stable"))).combine_chunks()
    parts = np.frombuffer(b"".join(rows.column("parts").to_pylist()), np.int8).reshape(len(rows), -1)
    scale, error = (rows.column(name).to_numpy() for name in ("scale", "error"))
    return rows, Tile(parts, scale, error, int((~outside).sum()), key[1] == key[2])


def _link(key: tuple, rows: pa.Table, threshold: float) -> pa.Table:
    """Links of a tile that are certain, and which rows have pairs that are not."""
    rows, tile = _tile(key, rows)
    links, is_open = Links(rows.column("copies").to_numpy()), np.zeros(len(rows), bool)
    for a, b, unsure in tile.pairs(threshold):
        links.add(a[~unsure], b[~unsure])
        is_open[a[unsure]] = is_open[b[unsure]] = True
    some, ids = (links.count > 0) | is_open, rows.column("vec_id").to_numpy()
    low, high = (pa.array(np.full(some.sum(), part.as_py(), np.int32)) for part in key[1:])
    return pa.Table.from_arrays(
        [pa.array(ids[some]), pa.array(links.count[some]), pa.array(ids[links.root][some]),
         pa.array(rows.column("row").to_numpy()[some]), pa.array(is_open[some]), low, high],
        ["vec_id", "links", "root", "row", "open", "low", "high"])


def _settle(key: tuple, rows: pa.Table, threshold: float) -> pa.Table:
    """Links among the open pairs of a tile, from the full vectors."""
    rows, tile = _tile(key, rows)
    values = levelled(_matrix(rows.column("v").combine_chunks()))
    norm, links = np.linalg.norm(values, axis=1), Links(rows.column("copies").to_numpy())
    for a, b, unsure in tile.pairs(threshold):
        a, b = a[unsure], b[unsure]
        for k in range(0, a.size, 1 << 16):
            x, y = a[k: k + (1 << 16)], b[k: k + (1 << 16)]
            near = np.einsum("ij,ij->i", values[x], values[y]) / (norm[x] * norm[y]) >= threshold
            links.add(x[near], y[near])
    some, ids = links.count > 0, rows.column("vec_id").to_numpy()
    return pa.Table.from_arrays(
        [pa.array(ids[some]), pa.array(links.count[some]), pa.array(ids[links.root][some])], ["vec_id", "links", "root"])


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of (vec_id, embedding): n_links, component_id and kept.

    Vectors that are null, empty, zero or hold a null or non-finite part link
    with nothing; vectors of different lengths do not link.  ``kept`` marks the
    smallest id of each component.  Repeated rows count as one vector and get
    equal results; different vectors under one vec_id are taken together, with
    the links of all.  Rows without a vec_id are left out.
    """
    vectors = vectors.select("vec_id", F.col("embedding").alias("v")).filter("vec_id is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    # Two hashes name the content, so copies are grouped without moving vectors.
    content = [F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2")]
    keyed = vectors.select("vec_id", *content, usable.alias("usable"))
    once = keyed.filter("usable").groupBy("vec_id", "h1", "h2").agg(F.count("*").alias("rows"))
    groups = once.groupBy("h1", "h2").agg(F.min_by("rows", "vec_id").alias("rows"), F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    groups = written(groups, "vector_groups")

    blocks = max(MIN_BLOCKS, -(-groups.count() // BLOCK_ROWS))
    name = ["vec_id", "h1", "h2"]
    distinct = vectors.select("vec_id", "v", *content).join(groups.select(F.col("first").alias("vec_id"), "h1", "h2", "rows", "copies"), name)
    distinct = distinct.filter("rows = 1").union(distinct.filter("rows > 1").dropDuplicates(name))
    own = F.pmod(F.xxhash64(F.lit(2), "vec_id"), F.lit(blocks)).cast("int")
    stored = distinct.select("vec_id", "copies", "v", F.size("v").alias("n"), own.alias("own"))
    stored = stored.mapInArrow(_quantised, StructType([*stored.schema, *FORM])).withColumn("row", F.monotonically_increasing_id())
    stored = written(stored, "quantised_vectors")

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = stored.drop("v").select("*", other).select(
        "*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).drop("other")
    sure = dealt.groupBy("n", "low", "high").applyInArrow(lambda key, rows: _link(key, rows, threshold), f"{LINKS}, {PLACE}")
    sure = written(sure, "vector_links")
    unsure = stored.join(sure.filter("open").select("row", "low", "high"), "row").groupBy("n", "low", "high")
    settled = unsure.applyInArrow(lambda key, rows: _settle(key, rows, threshold), LINKS)
    linked = written(sure.filter("links > 0").select("vec_id", "links", "root").union(settled), "all_vector_links")
    counts = linked.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    joined = components(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = groups.join(counts, "first", "left").join(joined.withColumnRenamed("id", "first"), "first", "left")
    found = found.filter("copies > 1 or links is not null").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = keyed.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int"))
    on = [salted[c] == found[c] for c in ("h1", "h2", "salt")]
    component = F.coalesce("component_id", "vec_id")
    return salted.join(found, [F.col("usable"), *on], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
