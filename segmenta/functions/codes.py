"""Coded values: yes/no flags, numeric scrubbing and catalog recoding."""

from pyspark.sql import Column, DataFrame, functions as F

from segmenta.functions.text import as_number, upper_clean

# Maximum catalog rows turned into literal lookup maps.
MAX_CATALOG_ROWS = 100_000


def binary_flag(c) -> Column:
    """Yes/no code to 1.0 / 0.0 / NULL.

    The trimmed, upper-cased value 'SI' or any number equal to 1 gives 1.0;
    'NO' or a number equal to 2 gives 0.0; anything else (97, 98, 99,
    'NO APLICA', empty, NULL) gives NULL.
    """
    return flag_of_clean(upper_clean(c))


def flag_of_clean(v: Column) -> Column:
    """:func:`binary_flag` of text that is trimmed and upper-cased."""
    n = as_number(v)
    # The frequent spellings are decided by plain comparisons; only the rest
    # pays for the numeric check.
    return (F.when(v.isin("1", "SI"), F.lit(1.0))
             .when(v.isin("2", "NO"), F.lit(0.0))
             .when(v.isNull() | v.isin("97", "98", "99", ""), F.lit(None).cast("double"))
             .when(n == 1.0, F.lit(1.0))
             .when(n == 2.0, F.lit(0.0))
             .otherwise(F.lit(None).cast("double")))


def scrub_number(c) -> Column:
    """Delete every character but digits, '.' and '-', then read a number (else NULL).

    '45 años' -> 45, '45,0' -> 450, '1.0E7' -> 1.07, '1-2' -> NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    # Most values are digits only, with nothing to delete.
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("double")).otherwise(F.regexp_replace(c, r"[^0-9.\-]", "").try_cast("double"))


def _catalog_rows(catalog: DataFrame, name: str):
    rows = (catalog.where(F.col("catalog") == name)
            .select("code", "label", "short_label")
            .limit(MAX_CATALOG_ROWS + 1).collect())
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"catalog {name} has more than {MAX_CATALOG_ROWS} codes")
    return sorted(rows, key=lambda r: r["code"])


def _number(text):
    import re
    from segmenta.functions.text import NUMBER_PATTERN
    if text is None or not re.match(NUMBER_PATTERN, text):
        return None
    return float(text)


def catalog_recoder(catalog: DataFrame, name: str):
    """Return a function mapping a raw column to its catalog label.

    A value (trimmed, upper-cased) matches an entry when it equals the label or
    the short label, or when value and code both read as numbers and are equal.
    The result is the short label, or the code when there is no short label.
    Unmatched values pass through trimmed and upper-cased; NULL stays NULL.
    The catalog is small and fixed, so it becomes literal maps evaluated inside
    whole-stage code generation, with no join.
    """
    text_map, num_map = {}, {}
    for r in _catalog_rows(catalog, name):
        out = r["short_label"] if r["short_label"] is not None else r["code"]
        for key in (r["label"], r["short_label"]):
            if key is not None:
                text_map.setdefault(key.strip().upper(), out)
        n = _number(r["code"].strip())
        if n is not None:
            num_map.setdefault(n, out)

    def recode(c) -> Column:
        v = upper_clean(c)
        by_text = (F.try_element_at(F.create_map(*[F.lit(x) for kv in text_map.items() for x in kv]), v)
                   if text_map else F.lit(None).cast("string"))
        by_num = (F.try_element_at(F.create_map(*[F.lit(x) for kv in num_map.items() for x in kv]),
                                   as_number(v))
                  if num_map else F.lit(None).cast("string"))
        return F.coalesce(by_text, by_num, v)

    return recode


def catalog_members(catalog: DataFrame, name: str):
    """Return a predicate: is a raw value a code, label or short label of the catalog.

    Compared trimmed and upper-cased; numeric codes are compared as numbers.
    """
    texts, nums = set(), set()
    for r in _catalog_rows(catalog, name):
        for key in (r["label"], r["short_label"]):
            if key is not None:
                texts.add(key.strip().upper())
        texts.add(r["code"].strip().upper())
        n = _number(r["code"].strip())
        if n is not None:
            nums.add(n)

    def member(c) -> Column:
        v = upper_clean(c)
        n = as_number(v)
        return v.isin(sorted(texts)) | (n.isin(sorted(nums)) if nums else F.lit(False))

    return member
