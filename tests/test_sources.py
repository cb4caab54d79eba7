"""Readers against pandas as a brute-force oracle, and made-up workbooks and
JSON documents with known contents."""

import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesight.sources import parsers, uploads


def test_csv_cells_match_pandas(spark, sf001):
    files = spark.read.parquet(os.path.join(sf001, "upload_files.parquet"))
    got = uploads.read_format(files, "csv").toPandas()
    raw = files.where(F.lower("file_name").endswith(".csv")).toPandas()
    checked = 0
    for rec in raw.itertuples():
        content = bytes(rec.content)
        try:
            content.decode("utf-8")
        except UnicodeDecodeError:
            assert (got.file_id == rec.file_id).sum() == 0
            continue
        if not content:
            continue
        want = pd.read_csv(io.BytesIO(content), dtype=str, encoding="utf-8-sig", keep_default_na=True)
        mine = got[got.file_id == rec.file_id].sort_values(["row_no", "ordinal"])
        assert len(mine) == want.size, rec.file_name
        for cell in mine.itertuples():
            expected = want.iat[cell.row_no - 1, cell.ordinal - 1]
            assert (cell.value is None) == pd.isna(expected), (rec.file_name, cell)
            if cell.value is not None:
                assert cell.value == expected
        checked += 1
    assert checked > 0


def test_column_types():
    assert parsers.parse_csv(b"a,b,c,d\n1,1.5,x,\n2,3,y,\n").rows[1] == ["2", "3", "y", None]


def test_types_inferred_per_column(spark):
    # A made-up CSV upload: byte-order mark, an NA token, quoted comma and doubled quotes.
    files = spark.createDataFrame(
        [(1, "d", "t.csv", None, b"\xef\xbb\xbfi,f,s,e,dt\n1,1.5,x,,2024-01-01\n-2,3,\"a,\"\"b\"\"\",NA,2024-01-02\n")],
        "file_id bigint, dataset_id string, file_name string, content_type string, content binary")
    cells = uploads.read_format(files, "csv").collect()
    types = {c.column_name: c.column_type for c in cells}
    assert types == {"i": "bigint", "f": "double", "s": "string", "e": "double", "dt": "string"}
    assert {c.value for c in cells if c.column_name == "s"} == {"x", 'a,"b"'}


def test_json_both_layouts():
    records = parsers.parse_json(b'[{"a": 1, "b": "x"}, {"b": null, "c": true, "a": 2.50}]')
    assert records.header == ["a", "b", "c"]
    assert records.rows == [["1", "x", None], ["2.50", None, "true"]]
    columns = parsers.parse_json(b'{"a": {"0": 1, "1": 2}, "b": {"1": "y", "0": "x"}}')
    assert columns.header == ["a", "b"] and columns.rows == [["1", "x"], ["2", "y"]]
    with pytest.raises(parsers.ParseError):
        parsers.parse_json(b'[1, 2]')


def make_xlsx(rows_xml: str, shared: list[str]) -> bytes:
    """A minimal workbook made up for the test: one sheet, shared strings."""
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   f'2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_first_sheet_sparse_cells():
    xml = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
           '<row r="2"><c r="A2"><v>3.25</v></c></row>'
           '<row r="3"><c r="B3" t="inlineStr"><is><t>hi</t></is></c><c r="C3"><v>9</v></c></row>')
    t = parsers.parse_xlsx(make_xlsx(xml, ["name", "price"]))
    assert t.header == ["name", "price"]
    assert t.rows == [["3.25", None], [None, "hi"]]
    with pytest.raises(parsers.ParseError):
        parsers.parse_xlsx(b"not a zip")


def test_format_choice():
    assert parsers.format_of("A.CSV", None) == "csv"
    assert parsers.format_of("x.bin", "application/json") == "json"
    assert parsers.format_of("x.txt", "text/plain") is None
    assert parsers.watcher_format("A.CSV") == "xlsx"
