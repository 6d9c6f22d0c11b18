"""Delivered files: the member-naming rule, CSV decoding edge cases and the ZIP scan."""

from __future__ import annotations

import zipfile

import pytest

from examflow.plans.bronze import bronze_rows
from examflow.sources.text_files import text_file_scan


HEADER = ["NU_INSCRICAO", "NO_MUNICIPIO_PROVA", "Q001"]
# Made-up delivery file: a reordered extra column, quoting, short and long rows, a blank line.
TEXT = (
    "EXTRA;Q001;NO_MUNICIPIO_PROVA;NU_INSCRICAO\r\n"
    'x;A;São Paulo;1\r\n'
    'x;"B";"x;y";2\r\n'
    '\r\n'
    'x;C;"a""b";3;surplus\r\n'
    'x;;"";4\r\n'
    'x;NA\r\n'
)


def _write_zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, data in members:
            z.writestr(name, data)


def test_text_scan_and_missing_column(spark, tmp_path):
    path = tmp_path / "one.csv"
    path.write_bytes(TEXT.encode("latin-1"))
    rows = text_file_scan(spark, [(str(path), "one.zip")], HEADER).collect()
    assert len(rows) == 5 and {r.source_archive for r in rows} == {"one.zip"}
    with pytest.raises(Exception, match="header lacks"):
        text_file_scan(spark, [(str(path), "one.zip")], ["NU_ANO"]).collect()


def test_bronze_rules_on_raw_lines(spark):
    from examflow import spec

    headers = list(spec.HEADER_NAMES)
    values = {h: "1" for h in headers}
    values.update({"NU_NOTA_MT": "NA", "NU_NOTA_CN": " NA", "TP_SEXO": "", "Q001": "null", "Q002": "Null"})
    schema = ", ".join(f"`{h}` string" for h in headers) + ", source_archive string, line_number bigint, EXTRA string"
    raw = spark.createDataFrame([(*[values[h] for h in headers], "b.zip", 2, "x"), (*[values[h] for h in headers], "a.zip", 9, "y")], schema)
    rows = sorted(bronze_rows(raw).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2] and rows[0].nu_nota_mt is None and rows[0].nu_nota_cn == " NA"
    assert rows[0].tp_sexo is None and rows[0].q001 is None and rows[0].q002 == "Null"
    assert "EXTRA" not in rows[0].asDict()
    with pytest.raises(ValueError, match="NU_ANO"):
        bronze_rows(raw.drop("NU_ANO"))
