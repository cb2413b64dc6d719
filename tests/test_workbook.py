"""The .xlsx decoder on small hand-built workbooks (made up for the test)."""

from __future__ import annotations

import io
import zipfile

from adlake.sources import workbook

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def _xlsx(sheets: dict[str, str], shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        tags = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{tags}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}" Target="worksheets/s{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, body in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}>{body}</worksheet>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
    return buf.getvalue()


def test_cells_shared_inline_numbers_and_gaps():
    body = ('<dimension ref="A1:D3"/><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="D1" t="inlineStr"><is><t>Note</t></is></c></row>'
            '<row r="3"><c r="A3"><v>1.40000000000042E+14</v></c><c r="B3" t="b"><v>1</v></c></row>'
            '</sheetData>')
    content = _xlsx({"Sponsored Products Campaigns": body, "Empty": "<sheetData/>"}, ["Campaign ID", "Flag"])
    rows = list(workbook.decode_workbook("f.xlsx", content))
    assert rows == [
        ("f.xlsx", "Sponsored Products Campaigns", 1, ["Campaign ID", "Flag", None, "Note"], None),
        ("f.xlsx", "Sponsored Products Campaigns", 3, ["1.40000000000042E+14", "TRUE", None, None], None),
    ]
    assert workbook.sheet_names(content) == ["Sponsored Products Campaigns", "Empty"]


def test_corrupt_file_gives_one_error_row_and_others_still_decode(spark):
    good = _xlsx({"S": '<sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData>'},
                 [])
    files = spark.createDataFrame([("good.xlsx", good), ("bad.xlsx", b"not a zip")], "path string, content binary")
    got = sorted(workbook.decode_workbooks(files).collect(), key=lambda r: r["path"])
    assert got[0]["path"] == "bad.xlsx" and got[0]["error"] and got[0]["cells"] is None
    assert (got[1]["sheet_name"], got[1]["row_num"], got[1]["cells"]) == ("S", 1, ["x"])
    assert workbook.sheet_names(b"not a zip") is None


def test_folder_listing_and_read(spark, scratch):
    import os
    good = _xlsx({"Sponsored Products Campaigns":
                  '<sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Entity</t></is></c></row></sheetData>'}, [])
    with open(os.path.join(scratch, "sp_20260401.xlsx"), "wb") as f:
        f.write(good)
    with open(os.path.join(scratch, "notes.csv"), "wb") as f:
        f.write(b"a,b\n")
    listing = {r["file_name"]: r for r in workbook.list_workbooks(spark, scratch).collect()}
    assert listing["sp_20260401.xlsx"]["sheet_names"] == ["Sponsored Products Campaigns"]
    assert listing["notes.csv"]["sheet_names"] is None
    decoded = workbook.read_workbooks(spark, scratch).collect()
    assert [(r["sheet_name"], r["cells"]) for r in decoded] == [("Sponsored Products Campaigns", ["Entity"])]


def test_a_workbook_cut_off_mid_sheet_gives_no_rows_and_keeps_its_date(spark, scratch):
    import os

    from adlake.plans import importer
    from adlake.sources import history

    def book(campaigns, end="</sheetData>"):
        rows = "".join(f'<row><c t="inlineStr"><is><t>{c}</t></is></c></row>' for c in ["Campaign ID", *campaigns])
        return _xlsx({"Sponsored Products Campaigns": f"<sheetData>{rows}{end}"}, [])

    folder, store, manifest = (os.path.join(scratch, n) for n in ("in", "history", "manifest"))
    os.makedirs(folder)
    path = os.path.join(folder, "sp_20260401.xlsx")
    for content, status in [(book(["A", "B"]), "imported"), (book(["C"] * 9000, end="<row>"), "unreadable")]:
        with open(path, "wb") as f:
            f.write(content)
        assert [r["status"] for r in importer.import_folder(spark, folder, store, manifest).collect()] == [status]
        assert sorted(r["campaign_id"] for r in history.scan_history(spark, store).collect()) == ["A", "B"]


def test_phonetic_guides_are_no_part_of_the_text():
    body = '<sheetData><row><c t="s"><v>0</v></c></row><row><c><v>1</v></c></row></sheetData>'
    content = _xlsx({"S": body}, ["x</t><phoneticPr/><rPh><t>guide</t></rPh><r><t>y</t></r><t>z"])
    assert [r[2:4] for r in workbook.decode_workbook("f", content)][1] == (2, ["1"])
    assert "guide" not in next(workbook.decode_workbook("f", content))[3][0]
