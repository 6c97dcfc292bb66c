"""Intermediate tables in the cluster's shared folder, and id ranges to split tables by."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.session import run_folder

SAMPLED_IDS = 10_000


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read back: later steps neither repeat them nor need their lineage."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def sampled(rows: DataFrame, key: str, count: int) -> DataFrame:
    """About ``count`` of the rows, or all if there are fewer: those whose key has a small hash.

    The threshold follows from the number of rows, so no sort and no limit is
    needed, and equal tables give equal samples.
    """
    share = min(1.0, count / max(rows.count(), 1))
    return rows.filter(F.shiftrightunsigned(F.xxhash64(key), 11) < int(share * (1 << 53)))


def id_bounds(rows: DataFrame, key: str, count: int) -> list[int]:
    """At most ``count`` - 1 ids of ``rows`` that split them into ranges of about equal size.

    They come from about ``SAMPLED_IDS`` ids, or twenty for each range if
    that is more.  Equal rows give equal bounds.
    """
    ids = rows.select(key).filter(F.col(key).isNotNull())
    found = sorted(row[0] for row in sampled(ids, key, max(SAMPLED_IDS, 20 * count)).distinct().collect())
    return sorted({found[len(found) * i // count] for i in range(1, count)}) if found else []


def range_number(key: str, bounds: list[int]) -> Column:
    """Which range between ``bounds`` an id lies in; null ids are in the first.

    Every so many bounds are compared first, and then only those that follow the last one passed.
    """
    if not bounds:
        return F.lit(0)
    step = int(len(bounds) ** 0.5) + 1

    def passed(some: Column) -> Column:
        return F.size(F.filter(some, lambda bound: F.coalesce(bound <= F.col(key), F.lit(False))))

    block = F.greatest(passed(F.lit(bounds[::step])) - 1, F.lit(0))
    return block * step + passed(F.slice(F.lit(bounds), block * step + 1, F.lit(step)))
