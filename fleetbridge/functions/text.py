"""Text, path and date helpers for device files.

Device files carry every value as text: codes keep leading zeros, numbers are
zero-padded digits, dates are ``yyMMdd`` or ``yyyyMMdd`` and times ``HHmmss``.
These helpers turn such text into typed columns without Python UDFs, and
render typed rows back into device lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (the property list), as a Java regex class.
# Device masters pad names with any of these, the ideographic space U+3000
# included, so plain trim() is not enough.
UNICODE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_part(path, index: int) -> Column:
    """Zero-based segment of a ``/``-separated path, null when absent."""
    return F.get(F.split(_col(path), "/"), index)


def area_of(path) -> Column:
    """Area: the second path segment (``inbox/<area>/<device>/...``)."""
    return path_part(path, 1)


def device_of(path) -> Column:
    """Device id: the third path segment."""
    return path_part(path, 2)


def base_name(path) -> Column:
    """The last path segment."""
    return F.element_at(F.split(_col(path), "/"), -1)


def strip_trailing_cr(c) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def strip_cr(c) -> Column:
    """Remove every carriage return."""
    return F.regexp_replace(_col(c), "\r", "")


def digits_long(c) -> Column:
    """Text of digits only as a long; null for blanks, signs or other text."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+\\z"), c.try_cast("long"))


def yymmdd_date(c) -> Column:
    """``yyMMdd`` read as 20yy; null when not six digits or not a real date."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{6}\\z"),
                  F.try_to_date(F.concat(F.lit("20"), c), "yyyyMMdd"))


def yyyymmdd_date(c) -> Column:
    """``yyyyMMdd``; null when not eight digits or not a real date."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}\\z"), F.try_to_date(c, "yyyyMMdd"))


def hhmmss_valid(c) -> Column:
    """True when the text is six digits forming a valid 24-hour ``HHmmss``."""
    return F.coalesce(_col(c).rlike("^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\\z"), F.lit(False))


def label_time(date, hhmmss) -> Column:
    """UTC timestamp of a date plus an ``HHmmss`` time; null if either is invalid."""
    t = _col(hhmmss)
    seconds = (F.unix_date(_col(date)).cast("long") * 86400
               + F.substring(t, 1, 2).cast("long") * 3600
               + F.substring(t, 3, 2).cast("long") * 60
               + F.substring(t, 5, 2).cast("long"))
    return F.when(hhmmss_valid(t) & _col(date).isNotNull(), F.timestamp_seconds(seconds))


def trim_unicode(c) -> Column:
    """Strip leading and trailing Unicode white space, U+3000 included."""
    return F.regexp_replace(
        _col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def unicode_padded(c) -> Column:
    """True when the text starts or ends with Unicode white space."""
    return F.coalesce(
        _col(c).rlike(f"^{UNICODE_SPACE_CLASS}|{UNICODE_SPACE_CLASS}$"), F.lit(False))


def has_separator(c) -> Column:
    """True when a cell holds a comma, CR or LF, which would corrupt a line."""
    return F.coalesce(_col(c).rlike("[,\r\n]"), F.lit(False))
