"""Many text columns as one short text, for rows that are sorted and shuffled in great numbers.

A row of text columns takes 16 bytes or more for each, even for a code of one digit. Packed, it
takes little more than its characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# In this order NULL sorts first, then the end of a value, then the marks for these three characters inside one.
NULL, END, ESCAPE = "\x00", "\x01", "\x02"
MARKS = {ESCAPE: ESCAPE + "\x05", END: ESCAPE + "\x04", NULL: ESCAPE + "\x03"}


def pack(columns: Sequence[str]) -> Column:
    """One text for all columns. Packed texts are equal where all columns are (NULL equal to NULL),
    and sort as a struct of the columns does."""
    values = [F.col(c) for c in columns]
    for character, mark in MARKS.items():
        values = [F.replace(v, F.lit(character), F.lit(mark)) for v in values]
    return F.array_join(F.array(*values, F.lit("")), END, NULL)


def packed_parts(packed: str) -> Column:
    """The packed columns as an array of texts that are equal where the values are, to compare rows."""
    return F.split(packed, END, -1)  # one character takes no regular expression


def packed_values(packed: str) -> Column:
    """The packed columns as an array, to be read with :func:`value_at`.

    One expression is applied to each in turn, and marks are sought only in rows that have any. Written
    out for all columns, the generated method would be too long for the JVM to compile."""
    def value(part: Column) -> Column:
        for character, mark in reversed(MARKS.items()):
            part = F.replace(part, F.lit(mark), F.lit(character))
        return part

    marked = F.contains(F.col(packed), F.lit(ESCAPE))
    return F.when(marked, F.transform(packed_parts(packed), lambda part: F.when(part != NULL, value(part)))).otherwise(
        F.transform(packed_parts(packed), lambda part: F.when(part != NULL, part)))


def value_at(values: Column, place: int) -> Column:
    return F.get(values, F.lit(place))
