"""Bottom-k fingerprints of texts, built from Spark SQL functions alone.

A text's fingerprint holds the ``SKETCH_SIZE`` smallest distinct hashes of its
five-word shingles, ascending.  Fingerprints of parts merge into that of the
whole, and two of them estimate resemblance, containment and the number of
distinct shingles.  Hashes have 48 bits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.llm.stored import id_bounds, range_number

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
HASH_BITS = 48


def sketch(text: Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text.

    A text with fewer words counts as one shingle; a null or blank text has an
    empty fingerprint.  Letter case does not matter.
    """
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", "     ")
    split = F.filter(F.split(spaced, " "), lambda word: word != "")

    def hashes(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - words + 1, F.lit(1)))
        hashed = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(tokens, i, words)), 64 - HASH_BITS))
        return F.when(F.size(tokens) > 0, hashed).otherwise(F.array().cast("array<bigint>"))

    # The one-element transform names the word list, so it is split once.
    return merged_sketch(F.transform(F.array(split), hashes)[0], size=size)


def merged_sketch(*parts: Column, size: int = SKETCH_SIZE) -> Column:
    """Fingerprint of all parts together."""
    joined = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.slice(F.sort_array(F.array_distinct(joined)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty fingerprints are alike."""
    both = merged_sketch(a, b, size=size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    full = (size - 1) * F.lit(float(1 << HASH_BITS)) / F.element_at(a, -1)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(full)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has; an empty ``a`` is contained."""
    shared = resemblance(a, b, size) * distinct_shingles(merged_sketch(a, b, size=size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def with_next(docs: DataFrame, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>`` from the row with the next doc_id; the last row takes the first.

    Rows are split into id ranges, and each range borrows the row that follows
    it, so no task needs to see all ids.  Rows without an id come first; rows
    with equal ids follow each other by ``columns``.
    """
    bounds = id_bounds(docs, "doc_id", ranges)
    first = docs.agg(F.min("doc_id")).first()[0]
    place = range_number("doc_id", bounds)
    before = F.when(F.col("doc_id").isin(bounds), place - 1) if bounds else F.lit(None).cast("int")
    around = F.when(F.col("doc_id") == first, F.lit(len(bounds)))
    homes = F.filter(F.array(
        F.struct(place.alias("range"), F.lit(0).alias("borrowed")), F.struct(before.alias("range"), F.lit(1).alias("borrowed")),
        F.struct(around.alias("range"), F.lit(2).alias("borrowed"))), lambda home: home["range"].isNotNull())
    rows = docs.select("doc_id", *columns, F.explode(homes).alias("home")).select("doc_id", *columns, "home.*")
    order = Window.partitionBy("range").orderBy("borrowed", "doc_id", *columns)
    following = [F.lead(column).over(order).alias(f"next_{column}") for column in columns]
    return rows.select("*", *following).filter("borrowed = 0").drop("range", "borrowed")


def edited_fingerprints(docs: DataFrame, ranges: int) -> DataFrame:
    """Fingerprint every text and a version whose second half is the next text's beginning.

    Adds n_chars, edited, fingerprint, edited_fingerprint, near_edited and
    near_next to doc_id; a null text is an empty one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("fingerprint", sketch(F.col("text"))), ["text", "fingerprint"], ranges)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.withColumn("edited_fingerprint", sketch(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
        resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal text of a fingerprint, twelve digits per hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")
