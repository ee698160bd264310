"""Reading raw extracts with their declared schemas.

An extract is read by name from a folder (``<folder>/<name>.parquet``) or
from an explicit URI in Parquet or CSV.  The declared schema is enforced: a
missing column or a column of another type fails the read, and the result
has exactly the declared columns, in declared order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas as S
from salesmart.warehouse.store import Warehouse

# Options for reading the CSV form of an extract: a header that must match
# the declared columns, failure on malformed rows, and the extracts' date and
# timestamp formats.  Quoted fields may hold commas, line breaks and doubled
# quotes; bare inch marks, backslashes and surrounding blanks stay as they are,
# and an empty field is NULL.  Since a record may span lines, one task reads a
# whole file, so a large extract should come as several files in a folder.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


class SchemaMismatch(ValueError):
    """An extract lacks a declared column or stores it with another type."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and select it."""
    declared = S.SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read extract ``name`` from ``folder`` and enforce its declared schema."""
    return conform(spark.read.parquet(extract_path(folder, name)), name)


def read_extract_uri(spark: SparkSession, uri: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read extract ``name`` from any URI Spark can read, as Parquet or CSV."""
    if fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).schema(S.SCHEMAS[name]).csv(uri)
        return conform(df, name)
    if fmt == "parquet":
        return conform(spark.read.parquet(uri), name)
    raise ValueError(f"unsupported extract format {fmt!r}")


@dataclass
class SalesTables:
    """The raw tables one job works on, read lazily from a folder.

    Frames can also be supplied directly (``SalesTables.of(...)``), which is
    how tests and derived jobs hand in their own rows.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "SalesTables":
        named = {}
        for key, df in frames.items():
            name = _ALIASES.get(key, key)
            named[name] = conform(df, name)
        return cls(spark=spark, folder=None, frames=named)

    @classmethod
    def loaded(cls, warehouse: Warehouse) -> "SalesTables":
        """The tables of a warehouse's raw layer, as the loads left them."""
        tables = {name: conform(warehouse.read_table("bronze", name), name) for name in S.RAW_TABLES}
        return cls(spark=warehouse.spark, frames=tables)

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not supplied")
            self.frames[name] = read_extract(self.spark, self.folder, name)
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "SalesTables":
        """A copy of this bundle with some tables replaced."""
        merged = dict(self.frames)
        for key, df in frames.items():
            name = _ALIASES.get(key, key)
            merged[name] = conform(df, name)
        return SalesTables(spark=self.spark, folder=self.folder, frames=merged)

    @property
    def sales(self) -> DataFrame:
        return self.get(S.SALES)

    @property
    def sales_update(self) -> DataFrame:
        return self.get(S.SALES_UPDATE)

    @property
    def customers(self) -> DataFrame:
        return self.get(S.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.get(S.PRODUCTS)

    @property
    def demographics(self) -> DataFrame:
        return self.get(S.DEMOGRAPHICS)

    @property
    def categories(self) -> DataFrame:
        return self.get(S.CATEGORIES)

    @property
    def locations(self) -> DataFrame:
        return self.get(S.LOCATIONS)

    @property
    def customer_locations(self) -> DataFrame:
        return self.get(S.CUSTOMER_LOCATIONS)


_ALIASES = {
    "sales": S.SALES,
    "sales_update": S.SALES_UPDATE,
    "customers": S.CUSTOMERS,
    "products": S.PRODUCTS,
    "demographics": S.DEMOGRAPHICS,
    "categories": S.CATEGORIES,
    "locations": S.LOCATIONS,
    "customer_locations": S.CUSTOMER_LOCATIONS,
}


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the declared schema of ``name``."""
    return spark.createDataFrame([], S.SCHEMAS[name])


__all__ = [
    "CSV_OPTIONS",
    "SalesTables",
    "SchemaMismatch",
    "conform",
    "empty_like",
    "extract_path",
    "read_extract",
    "read_extract_uri",
]
