"""Join texts on the Jaccard similarity of their word n-gram sets.

The join is exact but skips what set relations already tell:

* Equal sets are merged, and one of them answers for all.
* Sets are indexed by the n-grams that come first in a common order, rare ones
  first; two sets can only be similar if those prefixes share an n-gram.
* Each index list first links its sets to the one in which the n-gram stands
  foremost.  In a group of copies that is the one closest to all others, so
  the group hangs together after work that grows with its size only.
* A set takes over the answers of the similar set it was linked to: only pairs
  still in different groups are looked for.  For these the lists are cut into
  blocks by set size, and a set skips all blocks whose sizes its position in
  the list rules out.
* Parity signatures bound how much two sets differ and rule out most other pairs.
* What is left is compared exactly, on whole sets.

The common order needs no exact counts: n-grams that repeat within a task's
texts are counted, the most frequent of them go last.  It only affects speed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.functions.shipping import ship_by_value
from velotrack.llm.components import components
from velotrack.llm.maxent import frequent_words
from velotrack.llm.stored import written
from velotrack.llm.words import WordHasher, shingles, text_slices

ship_by_value(__name__)

WORDS = 5
PERCENT = 80
# N-grams whose order by frequency every task knows, and from how many
# repeats in one task on they are counted.
ORDERED_NGRAMS = 300_000
LOCAL_REPEATS = 3
BUFFERED_NGRAMS = 4_000_000
# Sizes in one block of an index list differ by at most this factor.
BLOCK_RATIO = 1.02
# Least number of bits in a set's signature; each is the parity of the n-grams that fall on it.
SIGNATURE_BITS = 1024
# Copies look up their group's answer in this many parts.
SALTS = 32
# Words of 64 bits in the bitmap that tells which texts a step may need.
BITMAP_WORDS = 1 << 18


def signature(grams: np.ndarray) -> np.ndarray:
    """Parity bits of a set, as 64-bit integers; a power of two of them, no fewer than its n-grams."""
    size = max(SIGNATURE_BITS, 1 << grams.size.bit_length())
    counts = np.bincount((grams % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """One row per text with its set's size and hashes, and rows with locally repeated n-grams.

    Rows with a null ``doc_id`` hold an n-gram in ``h1`` and its count in ``n``.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0
        names = ["doc_id", "n", "h1", "h2", "bits"]

        def flush() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            often = n >= LOCAL_REPEATS
            count = int(often.sum())
            return pa.RecordBatch.from_arrays(
                [pa.nulls(count, pa.int64()), pa.array(n[often], pa.int64()),
                 pa.array(grams[often].view(np.int64)), pa.array(np.zeros(count, np.int64)),
                 pa.nulls(count, pa.list_(pa.int64()))], names)

        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingles(*hasher(part.column("text")), words)
                held += sets
                size += sum(s.size for s in sets)
                sums = np.array([[s.sum(), (s * (s >> np.uint64(17) | np.uint64(1))).sum()] for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.size for s in sets], pa.int64()),
                     pa.array(sums[:, 0].copy().view(np.int64)), pa.array(sums[:, 1].copy().view(np.int64)),
                     pa.array([signature(s) for s in sets], pa.list_(pa.int64()))], names)
                if size >= BUFFERED_NGRAMS:
                    yield flush()
                    size = 0
        yield flush()

    return docs.mapInArrow(describe, "doc_id long, n long, h1 long, h2 long, bits array<long>")


def prefixes(docs: DataFrame, words: int, percent: int, grams: np.ndarray, counts: np.ndarray) -> DataFrame:
    """(doc_id, n, prefix): the first n-grams of each set in the common order."""
    shared = docs.sparkSession.sparkContext.broadcast((grams, counts.astype(np.int64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = shared.value
        hasher = WordHasher()
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingles(*hasher(part.column("text")), words)
                sizes = np.array([s.size for s in sets])
                every = np.concatenate(sets)
                weight = np.zeros(every.size, np.int64)
                if grams.size:
                    at = np.minimum(np.searchsorted(grams, every), grams.size - 1)
                    weight = np.where(grams[at] == every, counts[at], 0)
                ends = np.cumsum(sizes)
                found = []
                for s, end in zip(sets, ends.tolist()):
                    keep = s.size - -(-percent * s.size // 100) + 1 if s.size else 0
                    found.append(s[np.argsort(weight[end - s.size: end], kind="stable")[:keep]])
                at = np.r_[0, np.cumsum([f.size for f in found])].astype(np.int32)
                flat = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))],
                    ["doc_id", "n", "prefix"])

    return docs.mapInArrow(cut, "doc_id long, n long, prefix array<long>")


def marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``listed``: false only for rows whose doc_id is surely not among ``ids``.

    The ids are folded into a bitmap of fixed size, so it can be broadcast
    however many there are, and texts that a join would drop are not shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(64 * BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    bitmap = ids.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = docs.withColumn("slot", slot).withColumn("word", F.floor(F.col("slot") / 64))
    listed = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.join(F.broadcast(bitmap), "word", "left").select(*docs.columns, listed.alias("listed"))


def _overlap(n: Column, m: Column, percent: int) -> Column:
    """The least intersection of two similar sets of these sizes."""
    return F.ceil(percent * (n + m) / (100.0 + percent) - 1e-9)


def _halved(bits: Column, other: Column) -> Column:
    """A signature, folded to half its length if it is longer than the other."""
    half = (F.size(bits) / 2).cast("int")
    folded = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(bits) > F.size(other), folded).otherwise(bits)


def possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their signatures do not rule out.

    Every bit in which two signatures differ stands for an n-gram that only
    one of the sets has, so the sets differ in at least that many.
    """
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")), end)
    a, b = F.col("bits_a"), F.col("bits_b")
    bits = F.zip_with(_halved(a, b), _halved(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.coalesce(F.aggregate(bits, F.lit(0), lambda total, count: total + count), F.lit(0))
    n = F.col("n_a") + F.col("n_b")
    return pairs.filter(differ <= n - 2 * _overlap(F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def similar_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    needed = marked(docs, ends).filter("listed").drop("listed")
    texts = needed.join(ends, "doc_id").groupBy("a", "b").agg(F.collect_list("text").alias("texts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            similar = []
            for texts in batch.column("texts"):
                x, y = shingles(*hasher(texts.values), words)
                shared = np.intersect1d(x, y, assume_unique=True).size
                similar.append(100 * shared >= percent * (x.size + y.size - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return texts.mapInArrow(compare, "a long, b long")


def repeated_ids(docs: DataFrame) -> DataFrame:
    """The doc_ids that more than one row has."""
    counts = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
    return written(counts.filter("rows > 1").select("doc_id"), "repeated_ids")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per doc_id and text; only rows that may share their doc_id are shuffled."""
    split = marked(docs, repeated_ids(docs))
    return split.filter("not listed").union(split.filter("listed").dropDuplicates(["doc_id", "text"])).drop("listed")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of (doc_id, text): n_shingles and component_id.

    Two texts link when their sets' intersection is at least ``percent`` of
    their union; ``component_id`` is the smallest doc_id reachable by links.
    A text with fewer than ``words`` words counts as one n-gram; a null or
    blank text has an empty set and links with nothing.  Repeated rows
    get equal results, and other texts under the same doc_id results of their
    own; rows without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    repeated = repeated_ids(docs)
    if repeated.isEmpty():
        return _groups_by_id(docs, words, percent)
    # Rows that share their doc_id are told apart by their texts.
    keyed = marked(docs, repeated).withColumn("key", F.when(F.col("listed"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")))
    once = written(keyed.filter("listed").select("key", "text").distinct(), "repeated_texts")
    once = keyed.filter("not listed").select("key", "text").union(once).withColumnRenamed("key", "doc_id")
    groups = _groups_by_id(once, words, percent).select(F.col("doc_id").alias("key"), "n_shingles", F.col("component_id").alias("group"))
    rows = keyed.select("key", "doc_id").join(groups, "key").withColumn("salt", F.monotonically_increasing_id() % SALTS)
    rows = written(rows, "repeated_groups")
    lowest = rows.groupBy("group").agg(F.min("doc_id").alias("component_id")).select(
        "group", "component_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    return rows.join(lowest, ["group", "salt"]).select("doc_id", "n_shingles", "component_id")


def _groups_by_id(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``similar_groups`` of (doc_id, text) where every doc_id occurs once."""
    described = written(describe_sets(docs, words), "text_sets")
    sets = described.filter("doc_id is not null")
    groups = written(sets.filter("n > 0").groupBy("n", "h1", "h2").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")), "text_groups")
    repeated = described.filter("doc_id is null").groupBy(F.col("h1").alias("word")).agg(F.sum("n").alias("n"))
    order = frequent_words(written(repeated, "frequent_ngrams"), ORDERED_NGRAMS)

    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salted = sets.drop("bits").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    copied = groups.filter("copies > 1").select("n", "h1", "h2", "first", salts)
    copies = written(salted.join(copied, ["n", "h1", "h2", "salt"]).filter("doc_id != first").select("doc_id"), "text_copies")
    split = marked(docs, copies)
    firsts = split.filter("not listed").union(split.filter("listed").join(copies, "doc_id", "left_anti")).drop("listed")
    entries = prefixes(firsts, words, percent, order.words, order.counts).select(
        "doc_id", "n", F.posexplode("prefix").alias("at", "gram")).repartition("gram")
    # Both uses read the same shuffle.
    heads = entries.groupBy("gram").agg(F.min(F.struct("at", "n", "doc_id")).alias("head"), F.count("*").alias("sets"))
    lists = written(entries.join(heads.filter("sets > 1"), "gram"), "shared_ngrams")

    room = F.least(F.col("n") - F.col("at"), F.col("head.n") - F.col("head.at"))
    near_head = lists.filter((F.col("doc_id") != F.col("head.doc_id")) & (room >= _overlap(F.col("n"), F.col("head.n"), percent)))
    to_head = near_head.select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b")).distinct()
    to_head = written(possible_pairs(to_head, sets, percent), "head_pairs")
    links = written(similar_pairs(to_head, docs, words, percent), "head_links")

    labels = written(components(links), "head_groups").withColumnRenamed("id", "doc_id")
    apart = _pairs_apart(lists.drop("head", "sets"), labels, percent)
    apart = written(possible_pairs(apart, sets, percent), "open_pairs")
    links = links.union(similar_pairs(apart, docs, words, percent))

    joined = components(links).withColumnRenamed("id", "first")
    answers = groups.join(joined, "first", "left").filter("copies > 1 or component_id is not null").select(
        "n", "h1", "h2", F.coalesce("component_id", "first").alias("component_id"), salts)
    return salted.join(answers, ["n", "h1", "h2", "salt"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _pairs_apart(lists: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that the index lists cannot rule out."""
    rows = lists.join(labels, "doc_id", "left").withColumn("label", F.coalesce("component_id", "doc_id")).drop("component_id")
    # A group that holds most of an n-gram's sets is never compared with itself: one side of every pair lies outside it.
    counts = rows.groupBy("gram", "label").agg(F.count("*").alias("count"))
    mixed = counts.groupBy("gram").agg(F.max(F.struct("count", "label"))["label"].alias("largest_label"), F.count("*").alias("labels"))
    rows = rows.join(mixed.filter("labels > 1").drop("labels"), "gram")
    rows = written(rows.withColumn("outside", F.col("label") != F.col("largest_label")).drop("largest_label"), "open_ngrams")

    def block(size: Column) -> Column:
        return F.floor(F.log(size) / float(np.log(BLOCK_RATIO)))

    n, at = F.col("n"), F.col("at")
    # The partner is no larger, so its own entry must be near its list's front.
    index = rows.filter(n - at >= _overlap(n, n, percent)).select(
        "gram", block(n).alias("block"), *(F.col(c).alias(f"{c}_2") for c in ("doc_id", "n", "at", "label", "outside")))
    largest = F.least(n, F.floor((100.0 + percent) * (n - at) / percent - n + 1e-9))
    smallest = F.greatest(F.ceil(percent * n / 100.0 - 1e-9), F.lit(1))
    probe = rows.withColumn("largest", largest).withColumn("smallest", smallest).filter("largest >= smallest")
    probe = probe.withColumn("block", F.explode(F.sequence(block(F.col("smallest")), block(F.col("largest")))))
    room = F.least(n - at, F.col("n_2") - F.col("at_2"))
    ordered = (n > F.col("n_2")) | ((n == F.col("n_2")) & (F.col("doc_id") > F.col("doc_id_2")))
    apart = F.col("label") != F.col("label_2")
    sides = (probe.filter("outside").join(index, ["gram", "block"]),
             probe.filter("not outside").join(index.filter("outside_2"), ["gram", "block"]))
    found = sides[0].union(sides[1]).filter(apart & ordered & (room >= _overlap(n, F.col("n_2"), percent)))
    return found.select(F.col("doc_id").alias("a"), F.col("doc_id_2").alias("b")).distinct()
