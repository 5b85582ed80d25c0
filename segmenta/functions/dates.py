"""Strict parsing of the feed's mixed-format date texts.

Onset and admission dates arrive as ``M/d/yyyy`` or ``yyyy-MM-dd``; death dates
prefer ``yyyy-MM-dd``. The first format that parses wins; anything that is no
real calendar date in either format (``9999-99-99``, ``2020-3-5``, ``3/5/21``,
``2/30/2020``) is NULL. ``try_to_date`` keeps this NULL-safe under ANSI mode.
"""

from pyspark.sql import Column, functions as F

US_FORMAT = "M/d/yyyy"
ISO_FORMAT = "yyyy-MM-dd"
ONSET_FORMATS = (US_FORMAT, ISO_FORMAT)
DEATH_FORMATS = (ISO_FORMAT, US_FORMAT)

# Shapes a text must have before it is handed to the date parser. A failed
# parse is costly (the parser signals it with an exception), and most texts
# that fail one format, such as '9999-99-99' or the other format, are ruled out
# here by shape: month 1-12 and day 1-31 written as each format requires.
SHAPES = {
    US_FORMAT: r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}$",
    ISO_FORMAT: r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])$",
}


def parse_as(c: Column, fmt: str) -> Column:
    """``c`` parsed strictly with one format, else NULL."""
    # A cast reads ISO dates much faster than the parser of formats does.
    return F.when(c.rlike(SHAPES[fmt]), c.try_cast("date") if fmt == ISO_FORMAT else F.try_to_date(c, fmt))


def parse_first(c, formats) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[parse_as(c, f) for f in formats])


def parse_onset(c) -> Column:
    return parse_first(c, ONSET_FORMATS)


def parse_admission(c) -> Column:
    return parse_first(c, ONSET_FORMATS)


def parse_death(c) -> Column:
    return parse_first(c, DEATH_FORMATS)


def format_used(c, formats) -> Column:
    """Name of the first format in ``formats`` that parses ``c``, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.lit(None).cast("string")
    for f in reversed(formats):
        out = F.when(parse_as(c, f).isNotNull(), F.lit(f)).otherwise(out)
    return out
