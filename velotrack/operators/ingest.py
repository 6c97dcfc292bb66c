"""Validate positional trip CSV records and split them into rows and rejects.

Input is a DataFrame of physical lines ``(<source>, line_no, line)``, one
row per line of a CSV file, where ``<source>`` names the file (a staging path
or an archive key).  The first line of every file is a header and is
ignored; field names in it are never read, columns are taken by position.

Rows are judged independently, so the whole stage is a narrow map: no
shuffle, no Python, and the same code serves staged files, ZIP members and
streaming micro-batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.functions.convert import parse_float, parse_time, parse_uint32
from velotrack.functions.csvfields import split_csv_line, strip_one_cr
from velotrack.functions.names import basename, leading_month
from velotrack.schema import (
    CONVERTED_COLUMNS,
    FLOAT_COLUMNS,
    TEXT_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    UINT_COLUMNS,
)


def positional_records(lines: DataFrame, source: str = "path") -> DataFrame:
    """One row per CSV record: source, line_no, n_fields and 15 text fields.

    Line 1 of each file is skipped; one trailing CR is removed; lines that are
    then empty are skipped (lines of spaces are records).  Fields past the
    fifteenth are ignored and missing ones are null.
    """
    text = lines.select(source, "line_no", strip_one_cr(F.col("line")).alias("text")).filter(
        (F.col("line_no") > 1) & (F.col("text") != "")
    )
    return record_fields(text, "text", [source, "line_no"])


def record_fields(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Split the CSV record in column ``text`` into n_fields and the fifteen
    positional text fields, keeping the columns in ``keep``."""
    split = df.select(*keep, split_csv_line(F.col(text)).alias("fields"))
    return split.select(
        *keep,
        F.size("fields").alias("n_fields"),
        *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(TRIP_COLUMNS)],
    )


def reject_column() -> Column:
    """First converted column whose text does not convert, else null."""
    return first_failure_of({n: _convert(n) for n in CONVERTED_COLUMNS})


def first_failure_of(converted: dict) -> Column:
    return F.coalesce(*[F.when(c.isNull(), F.lit(n)) for n, c in converted.items()])


def _convert(name: str) -> Column:
    c = F.col(name)
    if name in UINT_COLUMNS:
        return parse_uint32(c)
    if name in FLOAT_COLUMNS:
        return parse_float(c)
    if name in TIME_COLUMNS:
        return parse_time(c)
    return F.coalesce(c, F.lit(""))


def first_failure(columns: list[str]) -> Column:
    """Name of the first column that is null, else null."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def typed_records(records: DataFrame, source: str = "path") -> DataFrame:
    """Records with the fifteen columns converted to their stored types.

    A field that does not convert is null; text columns are never null (a
    missing one is '').
    """
    return records.select(source, "line_no", *[_convert(n).alias(n) for n in TRIP_COLUMNS])


def judged_records(records: DataFrame, source: str = "path") -> DataFrame:
    """Typed records plus ``reject_column``, the first converted column that
    failed in file order (null for a valid row)."""
    typed = typed_records(records, source)
    return typed.withColumn("reject_column", first_failure(CONVERTED_COLUMNS))


def judged_with_raw(records: DataFrame, source: str = "path") -> DataFrame:
    """Raw text fields next to ``reject_column``; used to quarantine rejects."""
    converted = [_convert(n).alias(f"_t_{n}") for n in CONVERTED_COLUMNS]
    out = records.select(source, "line_no", *TRIP_COLUMNS, *converted)
    out = out.withColumn("reject_column", first_failure([f"_t_{n}" for n in CONVERTED_COLUMNS]))
    out = out.withColumn("reject_column", F.regexp_replace("reject_column", "^_t_", ""))
    return out.drop(*[f"_t_{n}" for n in CONVERTED_COLUMNS])


def row_verdicts(records: DataFrame, source: str = "path") -> DataFrame:
    """(source, line_no, valid, reject_column) for every record."""
    judged = judged_records(records, source)
    return judged.select(
        source, "line_no", F.col("reject_column").isNull().alias("valid"), "reject_column"
    )


def rows_where(judged: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The given columns of judged records that meet a condition on their verdict.

    A filter would be pushed below the split and repeat it for every column
    it tests; a generator stays where it is."""
    return judged.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def valid_rows(records: DataFrame, source: str = "path") -> DataFrame:
    """Valid records converted, with their source and line number."""
    judged = judged_records(records, source)
    return rows_where(judged, F.col("reject_column").isNull(), [c for c in judged.columns if c != "reject_column"])


def rejected_rows(records: DataFrame, source: str = "path") -> DataFrame:
    """Rejected records, raw, with the failing column and source month."""
    judged = judged_with_raw(records, source)
    return rows_where(judged, F.col("reject_column").isNotNull(), judged.columns).select(
        source,
        "line_no",
        leading_month(basename(F.col(source))).alias("src_month"),
        "reject_column",
        *TRIP_COLUMNS,
    )


def text_defaults(records: DataFrame, source: str = "path") -> DataFrame:
    """The four text columns of valid rows as stored: '' where missing."""
    return valid_rows(records, source).select(source, "line_no", *TEXT_COLUMNS)
