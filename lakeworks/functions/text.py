"""Text helpers: word tokens, single-space splits and Unicode normalization.

Tokenizing runs in the JVM with regular expressions. Unicode NFC composition
has no built-in Spark expression, so it is a vectorized pandas UDF, applied
only to the few tokens that carry combining marks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeworks.functions.casting import ColumnOrName, col

# A word: a maximal run of letters of any script.
WORD = r"\p{L}+"
# A word as written, letters together with any combining marks that follow them.
WORD_WITH_MARKS = r"[\p{L}\p{M}]+"
MARK = r"\p{M}"


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def space_tokens(c: ColumnOrName) -> Column:
    """Split on every single space, keeping empty tokens."""
    return F.split(col(c), " ", -1)


def _strip_marks(s: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.category(ch).startswith("M"))


def name_words(df: DataFrame, text: str, names: list[str], out: str = "word") -> DataFrame:
    """Words of ``text``, after NFC normalization, that equal one of ``names`` ignoring case.

    Words are maximal runs of letters in the NFC form of the text; other
    columns are kept. Tokens are cut once in the JVM as letters with any
    combining marks. Only candidate tokens, those containing a name with or
    without its marks, are composed to NFC by the pandas UDF and cut again
    into words, so Python sees a small share of the tokens and the result is
    the same as normalizing every text first.
    """
    keep = [c for c in df.columns if c != text]
    forms = {unicodedata.normalize("NFC", n).lower() for n in names} | {_strip_marks(n).lower() for n in names}
    pattern = "|".join(rf"\Q{f}\E" for f in sorted(forms))
    tok = F.col("_tok")
    coarse = df.select(*keep, F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD_WITH_MARKS), 0)).alias("_tok"))
    candidates = coarse.filter(F.lower(tok).rlike(pattern) | F.lower(F.regexp_replace(tok, MARK, "")).rlike(pattern))
    words = candidates.select(*keep, F.explode(F.regexp_extract_all(nfc(tok), F.lit(WORD), 0)).alias(out))
    wanted = [unicodedata.normalize("NFC", n).lower() for n in names]
    return words.filter(F.lower(F.col(out)).isin(wanted))
