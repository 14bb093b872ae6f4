"""Raw offer-sheet exports: CSV reading, banner skipping and typing (made-up sheets)."""

import os

from furrow.sources.sheets import CELLS, data_lines, offer_rows, read_sheet_csv, typed_cells
from hub import rows

SHEET_A = """Offer archive export - season 18,,,,,,,,,,
Week,Farm,Item,Unit,av_min,av_max,Case Size,Case Price,Cost,Notes,Archive Date
 7 ,Ash Farm,Leek - Baby,bunch, 12 ,20.0,10,25,2.50,"fresh, local",2024-07-08
7.0,Ash Farm,Plum,lb,n/a,,,,1.25,,TBD
Week,Farm,Item,Unit,av_min,av_max,Case Size,Case Price,Cost,Notes,Archive Date
"""
SHEET_B = """Offer archive export - season 19,,,,,,,,,,
Week,Farm,Item,Unit,av_min,av_max,Case Size,Case Price,Cost,Notes,Archive Date
12,Birch,Yam,lb,4,4,1,9,9.00,,2025-03-17
"""


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_csv_export_round_trip(spark, scratch):
    _write(scratch, "season18.csv", SHEET_A)
    _write(scratch, "season19.csv", SHEET_B)
    cells = read_sheet_csv(spark, scratch)
    assert cells.count() == 5 + 3
    assert set(cells.columns) == {"sheet_file", "sheet_row", *CELLS}
    data = data_lines(cells)
    assert data.count() == (5 + 3) - 2 * 2
    got = rows(offer_rows(cells), "sheet_row", "week", "season_week", "farm", "item", "av_min", "av_max", "notes",
               "archive_date")
    assert [g[:5] for g in got] == [
        (3, 7, "07", "Ash Farm", "Leek - Baby"),
        (3, 12, "12", "Birch", "Yam"),
        (4, 7, "07", "Ash Farm", "Plum"),
        (5, None, None, "Farm", "Item"),
    ]
    leek = [g for g in got if g[4] == "Leek - Baby"][0]
    assert leek[5:8] == (12.0, 20.0, "fresh, local") and str(leek[8]) == "2024-07-08"
    plum = [g for g in got if g[4] == "Plum"][0]
    assert plum[5:9] == (None, None, None, None)


def test_typed_cells_rejects_bad_type_string(spark, scratch):
    _write(scratch, "s.csv", SHEET_B)
    cells = read_sheet_csv(spark, scratch)
    try:
        typed_cells(cells, "icc")
    except ValueError:
        return
    raise AssertionError("a short type string must be refused")


def test_skip_columns_keeps_marked_positions(spark, scratch):
    _write(scratch, "s.csv", SHEET_B)
    typed = typed_cells(read_sheet_csv(spark, scratch), "icc-nn--n-D")
    assert typed.columns == ["sheet_file", "sheet_row", "week", "farm", "item", "av_min", "av_max", "cost",
                             "archive_date"]


def test_a_note_with_line_breaks_stays_in_its_row(spark, scratch):
    note = 'first line\nsecond ""line"", with a comma\n\nlast'
    _write(scratch, "s.csv", f'Season 18\nWeek,Farm\n7,Ash,Leek,lb,,,,,,"{note}",\n8,5" pots,Yam\n')
    found = rows(read_sheet_csv(spark, scratch), "sheet_row", "c01", "c02", "c10", "c11")
    assert found[2:] == [(3, "7", "Ash", note.replace('""', '"'), ""), (4, "8", '5" pots', "", "")]
