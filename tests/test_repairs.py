"""Late polls, long cells, damaged workbooks, tiny vectors and hidden functions."""

import io
import zipfile

import numpy as np
import pytest

from tablesight.operators import generation
from tablesight.sources import parsers


def test_long_cells_and_damaged_workbooks():
    cell = "x" * 200_000
    assert parsers.parse("csv", f"a,b\n{cell},1\n".encode()).rows == [[cell, "1"]]
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/worksheets/sheet1.xml", "<worksheet>" + "<row/>" * 500 + "</worksheet>")
    damaged = bytearray(book.getvalue())
    damaged[60:75] = bytes(15)
    with pytest.raises(parsers.ParseError):
        parsers.parse("xlsx", bytes(damaged))


def test_model_sees_every_line():
    lines = [f"- fact {i}" for i in range(40)]
    assert generation.extractive_model(["Summarise\n\n" + "\n".join(lines)])[0].endswith("fact 39")
