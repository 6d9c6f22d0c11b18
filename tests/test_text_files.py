"""Text files read in any number of splits give the records that one reader gives."""

from __future__ import annotations

import csv
import random

import pytest
from examflow.sources.text_files import text_file_scan


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """Two made-up files whose values hold line breaks, quotes and separators; and their records."""
    rng = random.Random(6)
    folder = tmp_path_factory.mktemp("text files %41")
    files, expected = [], []
    for name, end in (("a 1.csv", "\n"), ("b%20.csv", "\r\n")):
        columns = ["A", "B", "C"] if end == "\n" else ["C", "X", "A", "B"]
        rows = [[rng.choice(["", "x", "é;ü", 'say ""', '"', "a\nb", "\n\n\n" * 9, "long " * 30, " \t"]) for _ in columns] for _ in range(400)]
        with open(folder / name, "w", encoding="latin-1", newline="") as out:
            writer = csv.writer(out, delimiter=";", lineterminator=end)
            writer.writerow(columns)
            line = 2
            for k, row in enumerate(rows):
                short = row[: len(row) - 1] if k % 50 == 7 else row
                short = ["x", *short[1:]]
                writer.writerow(short)
                values = dict(zip(columns, short, strict=False))
                expected.append((name, line, *[values.get(c) or None for c in "ABC"]))
                line += 1 + sum(v.count("\n") for v in short)
                if k % 40 == 3:
                    out.write(end)
                    line += 1
        files.append((str(folder / name), name))
    return files, sorted(expected, key=repr)


@pytest.mark.parametrize("split_bytes", [None, 5000, 700, 37])
def test_same_records_from_any_number_of_splits(spark, delivered, split_bytes):
    files, expected = delivered
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "0"} if split_bytes else {}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = text_file_scan(spark, files, ["A", "B", "C"])
        assert sorted(map(tuple, got.collect()), key=repr) == expected
    finally:
        for name in settings:
            spark.conf.unset(name)
