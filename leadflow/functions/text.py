"""Column expressions for the text rules the jobs share.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.schemas import NULL_TOKENS

# Characters Python's str.strip() removes by default: the ASCII controls
# \t \n \v \f \r and \x1c-\x1f, space, \x85, and the Unicode space separators.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Remove white space from both ends as Python's str.strip() does.

    Spark's trim() removes only the space character; profile URLs and
    company names arrive padded with tabs, line breaks and no-break spaces.
    """
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def null_tokens_to_null(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null a text value that equals one of the missing-value tokens exactly."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def company_slug(c: Column | str) -> Column:
    """Company id from its display name.

    Strip outer white space, delete every space, comma and period, then
    lower-case; other punctuation stays and null stays null.
    """
    return F.lower(F.regexp_replace(py_strip(c), "[ ,.]", ""))


def first_name(c: Column | str) -> Column:
    """Text before the first space; the whole name if it has none; '' for null."""
    return F.coalesce(F.substring_index(_col(c), " ", 1), F.lit(""))


def last_name(c: Column | str) -> Column:
    """Everything after the first space, verbatim; '' when there is none or null."""
    c = _col(c)
    pos = F.instr(c, " ")
    rest = F.when(pos > 0, F.substr(c, pos + 1))
    return F.coalesce(rest, F.lit(""))


def email_domain(c: Column | str) -> Column:
    """Second '@'-separated piece, case kept; null when there is no '@'.

    'a@b@c' gives 'b' and 'a@' gives ''.
    """
    return F.get(F.split(_col(c), "@"), 1)


def normalize_profile_link(c: Column | str) -> Column:
    """Loose profile URL form: strip, cut the query string, drop trailing '/', lower."""
    stripped = py_strip(c)
    no_query = F.substring_index(stripped, "?", 1)
    return F.lower(F.regexp_replace(no_query, r"/+\z", ""))


def money_text(c: Column | str) -> Column:
    """Plain decimal text for a money amount.

    No exponent, no trailing fractional zeros and no trailing point:
    15000000 gives '15000000', 2500000.5 gives '2500000.5', 0 gives '0'.
    Null stays null.
    """
    text = _col(c).cast("decimal(38,2)").cast("string")
    return F.when(
        F.instr(text, ".") > 0, F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")
    ).otherwise(text)


def has_upper(c: Column | str) -> Column:
    """True when the text holds a character that lower-casing changes."""
    c = _col(c)
    return c != F.lower(c)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
