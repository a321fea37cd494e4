"""Key cleaning shared by every lookup and by deduplication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ordercraft.config import NULL_TOKENS

# Unicode white space (the White_Space property): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad to hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A trailing decimal point followed only by zeros, as spreadsheets add to IDs.
_TRAILING_ZEROS = r"\.0+$"


def strip_space(col: Column) -> Column:
    """Remove outer Unicode white space (no regular expression involved)."""
    return F.btrim(col, F.lit(WHITESPACE))


def _as_text(col: Column | str, data_type=None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (DoubleType, FloatType)):
        # Whole floating values print without exponent or fraction; NaN is no key.
        return F.when(F.isnan(c), F.lit(None)).otherwise(c.cast("decimal(38,0)").cast("string"))
    return c.cast("string")


def normalize_key(col: Column | str, data_type=None, anywhere: bool = False) -> Column:
    """Normalise a key: text, outer whitespace removed, trailing ``.0…`` removed.

    ``'42.0'``, ``' 42 '`` and ``'42'`` padded with a tab or no-break space all
    become ``'42'``; ``'10.00'`` becomes ``'10'`` while ``'1.05'`` is kept.  An
    empty result or a null token (``N/A``, ``NULL``, ``nan`` ...) is null.  Case
    is kept.  ``anywhere=True`` removes every ``'.0'`` before trimming, the
    literal spreadsheet clean-up rule (``'1.05'`` becomes ``'15'``).
    ``data_type`` is the source column's type when it is not text.
    """
    text = _as_text(col, data_type)
    if anywhere:
        trimmed = strip_space(F.replace(text, F.lit(".0"), F.lit("")))
    else:
        t = strip_space(text)
        # Most keys have no trailing ".0"; the pattern runs only on those that may.
        trimmed = F.when(t.endswith("0") & t.contains("."), F.regexp_replace(t, _TRAILING_ZEROS, "")).otherwise(t)
    return F.when(trimmed.isin("", *NULL_TOKENS), F.lit(None).cast("string")).otherwise(trimmed)


def clean_cell(col: Column | str) -> Column:
    """A workbook text cell as stored, with empty text and null tokens as null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin("", *NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)
