SELECT sheet_file, sheet_row, c01, c02, c03, c04, c05, c06, c07, c08, c09, c10, c11 FROM offer_sheet_export WHERE sheet_row > 2
