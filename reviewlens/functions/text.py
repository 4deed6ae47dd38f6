"""Text helpers: result-row rendering and title folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRLF = "\r\n"


def row_text(key: Column | str, cnt: Column | str) -> Column:
    """``(key,cnt)`` with no spaces or quoting; a null key prints as ``null``."""
    key = F.col(key) if isinstance(key, str) else key
    cnt = F.col(cnt) if isinstance(cnt, str) else cnt
    return F.concat(F.lit("("), F.coalesce(key, F.lit("null")), F.lit(","),
                    cnt.cast("string"), F.lit(")"))


@F.pandas_udf(T.StringType())
def _nfkc(titles: pd.Series) -> pd.Series:
    return titles.map(lambda t: unicodedata.normalize("NFKC", t) if isinstance(t, str) else None)


def nfkc(text: Column | str) -> Column:
    """Unicode NFKC normal form (Arrow-batched; Spark has no built-in for it)."""
    text = F.col(text) if isinstance(text, str) else text
    return _nfkc(text)


# Unicode white space (Java regex property), not only ASCII blanks.
WHITE_SPACE = r"\p{IsWhite_Space}"


def strip_white_space(text: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(text, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def title_key(title: Column | str) -> Column:
    """Fold spelling differences: NFKC, lower case, trim, collapse inner white space."""
    folded = F.lower(nfkc(title))
    return strip_white_space(F.regexp_replace(folded, rf"{WHITE_SPACE}+", " "))
