"""Typed table readers and raw offer-sheet scans."""

from furrow.sources.sheets import offer_rows, read_sheet_csv, typed_cells
from furrow.sources.tables import SCHEMAS, HubTables, hub_tables, read_table

__all__ = ["SCHEMAS", "HubTables", "hub_tables", "offer_rows", "read_sheet_csv", "read_table", "typed_cells"]
