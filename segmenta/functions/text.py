"""Text normalisation expressions."""

from pyspark.sql import Column, functions as F

# A decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters removed by trimming: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regex)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def upper_clean(c) -> Column:
    """Trimmed and upper-cased text; NULL stays NULL."""
    return F.upper(strip_ws(c))


def case_key(c) -> Column:
    """Case key of a raw id: trimmed and lower-cased; empty text becomes NULL."""
    k = F.lower(strip_ws(c))
    return F.when(k != "", k)


def as_number(c) -> Column:
    """The value of text that is a plain decimal number, else NULL (no trimming)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
