"""Text cleaning helpers."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from velotrack.functions.shipping import ship_by_value

ship_by_value(__name__)


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


@pandas_udf(T.StringType())
def nfc_strip(names: pd.Series) -> pd.Series:
    """Unicode NFC form without surrounding white space, case kept.

    Spark has no built-in Unicode normaliser; this Arrow-batched helper is
    applied to distinct names only, never to every trip row.
    """
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())
