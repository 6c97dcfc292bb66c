"""Mix sources to target weights by repeating and thinning their documents.

Every source's share of the mix is a target number of words.  Target over
size gives its repetition rate; a document is taken floor(rate) times, plus
once more when a draw seeded by its id falls below the rate's fraction.
Words are counted per source with partial sums, so a source with a third of
all rows costs no more than the others, and documents never move.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.llm.stored import written

WORD = r"[^\x20\x09-\x0D]+"
# Weights by position in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_RATE = 2.0


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources share ``share`` times all words by weight.  None gets more than
    ``max_rate`` times its size; what is cut goes to the others by weight.
    Sources whose cap is low for their weight reach it first, so in that order
    each row can tell from running sums whether it is capped.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * max_rate
    ranked = sizes.withColumn("weight", weight).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # Beyond the last capped source the level stays what it was there.
    ranked = ranked.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    free = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy())
    target = F.when(F.col("capped"), F.col("cap")).otherwise(free["level"] * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def copies(rate: Column, key: Column, seed: int = 17) -> Column:
    """floor(rate) plus one with probability of the fraction, drawn from the key."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_sources(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` plus size, source_size, target and copies.

    A null source is a source of its own, last in order.  A document without
    words counts 0; a source without words has rate 0.  Rows with equal ids
    draw alike.  Columns already called so are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Written first, the one row per source has a known size, and texts need not be shuffled to meet it.
    targets = written(source_targets(sizes), "source_targets").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("copies", copies(rate, F.col("doc_id")))
    )


def emit_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    mixed = mix_sources(rows).filter(F.col("copies") > 0)
    repeat = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.select("row", repeat.alias("copy")).select("row.*")
