"""Reading made-up workbooks: header rules and sheets longer than one batch."""

from __future__ import annotations

import zipfile

import pytest

from quotapace.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_workbook(path, rows) -> None:
    cells = "".join("<row>" + "".join(f'<c t="str"><v>{value}</v></c>' for value in row) + "</row>" for row in rows)
    with zipfile.ZipFile(path, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets>'
                                         '<sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels",
                      f'<Relationships xmlns="{PACKAGE}"><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>')
        file.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')


def test_headers_that_collide_or_lack_a_column_fail():
    assert workbooks.map_headers([" City", None, "VOLUME "], ["volume", "city"]) == {"volume": 2, "city": 0}
    with pytest.raises(workbooks.WorkbookError, match="collide"):
        workbooks.map_headers(["City", " city "], ["city"])
    with pytest.raises(workbooks.WorkbookError, match="volume"):
        workbooks.map_headers(["city"], ["city", "volume"])


def test_long_sheet_keeps_all_rows_in_order(spark, tmp_path):
    n = 2 * workbooks.BATCH_ROWS + 5
    write_workbook(tmp_path / "long.xlsx", [(" City", "Revenue"), *((f"c{i}", i / 2) for i in range(1, n + 1))])
    write_workbook(tmp_path / "empty.xlsx", [])
    rows = workbooks.read_workbooks(spark, str(tmp_path), ["city", "revenue"])
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[1]) == [
        ("long.xlsx", i, f"c{i}", i / 2) for i in range(1, n + 1)]
