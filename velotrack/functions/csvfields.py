"""Split one CSV line into its fields with JVM-side regular expressions.

A record is one physical line.  Fields are separated by commas; a field that
starts with a double quote runs to its closing quote (or to the end of the
line when there is none), a doubled quote inside it stands for one quote and
the enclosing quotes are dropped.  Any other character, spaces included, is
kept as is.  The split runs as ``regexp_extract_all`` plus ``transform`` so it
stays inside whole-stage code generation instead of a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, introduced by the comma that precedes it (the line is prefixed
# with a comma so the first field has one too): either a quoted part, closed
# or running to the end, plus any text up to the next comma, or plain text.
# Groups are possessive: a long quoted field must not be kept for backtracking.
_FIELD = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'
# Parts of a raw quoted field: quoted body, optional closing quote, tail.
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'
# A line whose every field is quoted and holds no quote itself: the usual
# export form.  Its fields are the text between the outer quotes split on
# the quote-comma-quote separator.
_ALL_QUOTED = r'^"[^"]*+"(?:,"[^"]*+")*+\z'


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """Array of the raw (still quoted) field texts of a line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(raw: Column) -> Column:
    """Decode one raw field: drop enclosing quotes, undouble inner quotes."""
    body = F.regexp_replace(F.regexp_extract(raw, _QUOTED, 1), '""', '"')
    tail = F.regexp_extract(raw, _QUOTED, 2)
    return F.when(raw.startswith('"'), F.concat(body, tail)).otherwise(raw)


def split_csv_line(line: Column) -> Column:
    """Array of decoded field values of one CSV record.

    Fully quoted lines take a plain split, which keeps generated code and
    skips the per-field lambda; every other line takes the general split.
    Both give the same fields for a fully quoted line.
    """
    inner = F.substr(line, F.lit(2), F.length(line) - 2)
    return F.when(line.rlike(_ALL_QUOTED), F.split(inner, '","', -1)).otherwise(
        F.transform(raw_fields(line), unquote)
    )
