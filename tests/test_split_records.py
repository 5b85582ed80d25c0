"""Records with line breaks in quoted values, against a reader that goes line by line."""

import random
import re

import pytest

from segmenta import jobs
from segmenta.sources import split_records
from segmenta.sources.delimited import DELIMITERS


def split(text: str, delimiter: str) -> list[str] | None:
    """Unquoted fields of a well-formed text, else None."""
    field = rf'"(?:[^"]|"")*"|[^"{re.escape(delimiter)}]*'
    if text == "" or not re.fullmatch(rf"(?:{field})(?:{re.escape(delimiter)}(?:{field}))*", text):
        return None
    found = re.findall(rf"{re.escape(delimiter)}({field})", delimiter + text)
    return [f[1:-1].replace('""', '"') if f.startswith('"') else f for f in found]


def read(lines: list[str]) -> tuple[list, list]:
    """All records of one file, and the numbers of the lines that belong to none."""
    header = lines[0].removeprefix("﻿")
    delimiter = max(DELIMITERS, key=lambda d: len(header.split(d)))
    n, records, malformed, i = len(header.split(delimiter)), [], [], 1
    is_open = [line.count('"') % 2 == 1 for line in lines]
    while i < len(lines):
        end = next((j for j in range(i + 1, len(lines)) if is_open[j]), None) if is_open[i] else None
        for last in ([end] if end else []) + [i]:
            fields = split("\n".join(lines[i:last + 1]), delimiter)
            if fields and len(fields) == n:
                records.append((i + 1, last + 1, fields))
                i = last
                break
        else:
            malformed.append(i + 1)
        i += 1
    return records, malformed


def made_up_file(seed: int) -> list[str]:
    """Lines made up for this test: whole and split records, stray quotes and short lines."""
    rng = random.Random(seed)
    d = DELIMITERS[seed % 4]
    pieces = ["a", "", '"b"', f'"x{d}y"', '"two\nlines"', '"say ""hi""\n\nbye"', f'"1{d}"\n', '"', 'c"', '"\n"', f'"q{d}\n{d}""r"']
    rows = [d.join(rng.choices(pieces, weights=[9, 3, 3, 3, 4, 3, 1, 1, 1, 1, 2], k=rng.choice([3, 3, 3, 2]))) for _ in range(60)]
    return [d.join(["id", "note", "age"]), *"\n".join(rows).split("\n")]


@pytest.mark.parametrize("block", [7, 10_000])
def test_equals_a_reader_that_goes_line_by_line(spark, monkeypatch, block):
    monkeypatch.setattr(split_records, "LINES_AT_ONCE", block)
    files = {f"file{i}": made_up_file(i) for i in range(24)} | {"only header": ["a,b"], "never closed": ["a,b", '1,"x', "2,3"]}
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    parts = split_records.rejoin(spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(5))
    records = sorted((r.file_name, r.first_line, r.last_line, r.fields) for r in parts["records"].collect())
    malformed = sorted((r.file_name, r.line_no) for r in parts["malformed"].collect())
    expected = {name: read(lines) for name, lines in files.items()}
    assert records == sorted((name, *r) for name, (found, _) in expected.items() for r in found)
    assert malformed == sorted((name, n) for name, (_, left) in expected.items() for n in left)
    assert any(r[2] > r[1] for r in records)


def test_every_uploaded_line_is_in_one_record_or_quarantined(spark, odd, tmp_path):
    records = jobs.rejoin_split_records(spark, odd, str(tmp_path / "quarantine")).collect()
    lines = jobs._lines(spark, odd).where("line_no > 1").count()
    assert sum(r.last_line - r.first_line + 1 for r in records) + spark.read.parquet(str(tmp_path / "quarantine")).count() == lines
