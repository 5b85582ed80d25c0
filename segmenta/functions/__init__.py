"""Column expressions shared by the operators. All are built-in Spark SQL functions."""

from segmenta.functions.text import case_key, strip_ws, upper_clean, as_number
from segmenta.functions.dates import parse_onset, parse_admission, parse_death, parse_first
from segmenta.functions.codes import binary_flag, scrub_number, catalog_recoder, catalog_members

__all__ = [
    "case_key", "strip_ws", "upper_clean", "as_number",
    "parse_onset", "parse_admission", "parse_death", "parse_first",
    "binary_flag", "scrub_number", "catalog_recoder", "catalog_members",
]
