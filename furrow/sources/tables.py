"""Typed readers for the hub's tables.

Each table is read with fixed column types, by name, ignoring any extra
columns the export carries.  Selecting only the typed columns keeps the
Parquet scans pruned: later ``select``s narrow them further, and filters on
these columns are pushed into the scan.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Column names and types of every table the queries read.
SCHEMAS: dict[str, T.StructType] = {
    "farm_produce": _schema(
        "line_id bigint, farm string, item string, season_week string, date date, "
        "av_min double, av_max double, order_qty double, cost double, unit string, "
        "case_price double, offer_source string, offer_status string, farm_notes string, "
        "archive_date date"
    ),
    "master_item_list": _schema(
        "item string, category string, preferred_per_value string, case_size double, "
        "farmer_dashboard_notes string, item_code string, snapshot_date date"
    ),
    "farmer_list": _schema("farm string, detail string, county string, certification string, snapshot_date date"),
    "share_list": _schema(
        "group_id string, site_name string, share_size double, max_members int, snapshot_date date, status string"
    ),
    "share_rotation": _schema("date date, season_week string, group_id string, pickup_day string, rotation_slot int"),
    "weekly_share_lists": _schema(
        "season_week string, item string, group_id string, amt_share int, prcnt_amnt double, "
        "unit string, list_date date"
    ),
    "share_numbers": _schema(
        "season_week string, group_id string, slot string, members int, share_type string, entered_date date"
    ),
    "sales_only": _schema("season_week string, item string, sold string, store string, recorded_date date"),
    "offer_sheet_export": _schema(
        "sheet_file string, sheet_row int, c01 string, c02 string, c03 string, c04 string, c05 string, "
        "c06 string, c07 string, c08 string, c09 string, c10 string, c11 string"
    ),
}

# The dated lists whose snapshot must match the offers' latest archive date.
DATED_LISTS = ("master_item_list", "share_list", "farmer_list")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table under ``root``: ``<root>/<name>.<fmt>`` (a file or a folder of parts)."""
    return posixpath.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from ``path`` with its fixed column types, extra columns ignored."""
    schema = SCHEMAS[name]
    # Passing the schema skips footer-based schema inference on the driver; columns
    # are matched by name, so extra columns in the files are never read.
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_table(spark: SparkSession, path: str, name: str, stream: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` from CSV exports with a header row, matching columns by header name.

    Every cell is read as text, trimmed, and a blank cell becomes null; text
    that does not parse as the column's type becomes null instead of failing
    the job.  Extra columns are ignored.  With ``stream`` (options of the file
    source) the files are read as a stream.
    """
    from furrow.functions.expressions import blank_to_null, parse_date, parse_double, parse_whole

    def parse(cell, kind):
        if isinstance(kind, T.StringType):
            return blank_to_null(cell)
        if isinstance(kind, T.DoubleType):
            return parse_double(cell)
        if isinstance(kind, T.IntegerType):
            return parse_whole(cell)
        if isinstance(kind, T.LongType):
            d = parse_double(cell)
            return F.when(d == F.floor(d), d.cast("long"))
        return parse_date(cell)

    reader = spark.read.option("header", True)
    if stream is not None:
        # A stream needs the columns named beforehand; all of them are text.
        reader = spark.readStream.schema(reader.csv(path).schema).option("header", True).options(**stream)
    raw = reader.csv(path)
    return raw.select(
        *[parse(F.col(f"`{f.name}`"), f.dataType).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    )


class HubTables:
    """The hub's tables under one root folder, read lazily with fixed types.

    ``paths`` may override where individual tables live, and ``fmt`` picks
    Parquet (the default) or CSV exports with a header row.  ``as_of`` - the
    offers' latest archive date - is computed once, on first use, as a single
    aggregate; every view treats it as a literal so that snapshot filters are
    pushed into the scans.
    """

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None, fmt: str = "parquet"):
        if fmt not in ("parquet", "csv"):
            raise ValueError("fmt must be 'parquet' or 'csv'")
        self.spark = spark
        self.root = root
        self.paths = dict(paths or {})
        self.fmt = fmt
        self.formats: dict[str, str] = {}
        self._as_of: dt.date | None = None
        self._first_stated: dt.date | None = None
        self._dates_read = False
        self._archived_by: dt.date | None = None

    def table(self, name: str) -> DataFrame:
        fmt = self.formats.get(name, self.fmt)
        path = self.paths.get(name) or table_path(self.root, name, fmt)
        reader = read_csv_table if fmt == "csv" else read_table
        df = reader(self.spark, path, name)
        if name == "farm_produce" and self._archived_by is not None:
            df = df.filter(F.col("archive_date") <= F.lit(self._archived_by))
        return df

    @property
    def farm_produce(self) -> DataFrame:
        return self.table("farm_produce")

    @property
    def master_item_list(self) -> DataFrame:
        return self.table("master_item_list")

    @property
    def farmer_list(self) -> DataFrame:
        return self.table("farmer_list")

    @property
    def share_list(self) -> DataFrame:
        return self.table("share_list")

    @property
    def share_rotation(self) -> DataFrame:
        return self.table("share_rotation")

    @property
    def weekly_share_lists(self) -> DataFrame:
        return self.table("weekly_share_lists")

    @property
    def share_numbers(self) -> DataFrame:
        return self.table("share_numbers")

    @property
    def sales_only(self) -> DataFrame:
        return self.table("sales_only")

    @property
    def offer_sheet_export(self) -> DataFrame:
        return self.table("offer_sheet_export")

    @property
    def as_of(self) -> dt.date | None:
        """Latest archive date of the offers (null dates ignored)."""
        if self._as_of is None:
            self._read_dates()
        return self._as_of

    @property
    def first_stated(self) -> dt.date | None:
        """Earliest date of an offer line with a stated bound: where the trend views start."""
        if not self._dates_read:
            self._read_dates()
        return self._first_stated

    def _read_dates(self) -> None:
        """Both dates from one aggregate over the offers."""
        stated = F.when(F.coalesce("av_max", "av_min").isNotNull(), F.col("date"))
        latest, self._first_stated = self.farm_produce.agg(F.max("archive_date"), F.min(stated)).first()
        self._as_of = self._as_of or latest
        self._dates_read = True

    def remember_as_of(self, as_of: dt.date) -> None:
        """Record an as-of date already computed from the same offers (e.g. by the snapshot gate)."""
        if self._as_of is None and self._archived_by is None:
            self._as_of = as_of

    def with_offers(self, path: str) -> "HubTables":
        """The same tables, with offer lines read from ``path`` and the as-of date kept."""
        other = HubTables(self.spark, self.root, {**self.paths, "farm_produce": path}, self.fmt)
        other.formats = {**self.formats, "farm_produce": "parquet"}
        other._as_of = self.as_of
        other._archived_by = self._archived_by
        return other

    def as_archived_on(self, as_of: dt.date) -> "HubTables":
        """The tables as they stood on ``as_of``: only offers archived by then count."""
        other = HubTables(self.spark, self.root, self.paths, self.fmt)
        other.formats = dict(self.formats)
        other._as_of = as_of
        other._archived_by = as_of
        return other


def hub_tables(spark: SparkSession, root: "str | HubTables", fmt: str = "parquet") -> HubTables:
    """The hub's tables under ``root``, as Parquet or as CSV exports.

    Every query accepts a ``HubTables`` bundle in place of the root folder, which
    is how CSV exports or relocated tables reach them; a bundle is returned as is.
    """
    return root if isinstance(root, HubTables) else HubTables(spark, root, fmt=fmt)
