"""Dataset specifications for the yellow and green monthly trip files.

One frozen spec per dataset replaces duplicated per-dataset code: it lists
the columns in file order with the type each load path gives them, the
pickup and dropoff columns, the fingerprint columns and the file-name
pattern. Two load paths type the same file differently and both are kept:

* *refresh* (typed by header name, pandas-like): ids are ``bigint``;
* *incremental* (bound by position, like a bulk ``COPY``): ids stay text and
  small counters are ``int``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
BIGINT = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
TS = T.TimestampNTZType()
DATE = T.DateType()


@dataclass(frozen=True)
class Column:
    name: str
    incremental: T.DataType
    refresh: T.DataType


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    columns: tuple[Column, ...]
    pickup: str
    dropoff: str
    fingerprint: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def file_name(self, year: int, month: int) -> str:
        """Monthly CSV name, ``{dataset}_tripdata_YYYY-MM.csv``."""
        return f"{self.name}_tripdata_{year:04d}-{month:02d}.csv"

    def raw_schema(self) -> T.StructType:
        """Every field as text, in file order (how a CSV reads before typing)."""
        return T.StructType([T.StructField(c.name, STRING) for c in self.columns])

    def incremental_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.incremental) for c in self.columns])

    def refresh_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.refresh) for c in self.columns])

    def history_schema(self) -> T.StructType:
        """History and staging layout: id and file lineage first, then the file's columns."""
        lead = [T.StructField("unique_row_id", STRING), T.StructField("filename", STRING)]
        return T.StructType(lead + list(self.incremental_schema().fields))


def _money(name: str) -> Column:
    return Column(name, DOUBLE, DOUBLE)


YELLOW = DatasetSpec(
    name="yellow",
    columns=(
        Column("VendorID", STRING, BIGINT),
        Column("tpep_pickup_datetime", TS, TS),
        Column("tpep_dropoff_datetime", TS, TS),
        Column("passenger_count", INT, BIGINT),
        Column("trip_distance", DOUBLE, DOUBLE),
        Column("RatecodeID", STRING, BIGINT),
        Column("store_and_fwd_flag", STRING, STRING),
        Column("PULocationID", STRING, BIGINT),
        Column("DOLocationID", STRING, BIGINT),
        Column("payment_type", INT, BIGINT),
        _money("fare_amount"),
        _money("extra"),
        _money("mta_tax"),
        _money("tip_amount"),
        _money("tolls_amount"),
        _money("improvement_surcharge"),
        _money("total_amount"),
        _money("congestion_surcharge"),
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    fingerprint=("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                 "PULocationID", "DOLocationID", "fare_amount", "trip_distance"),
)

GREEN = DatasetSpec(
    name="green",
    columns=(
        Column("VendorID", STRING, BIGINT),
        Column("lpep_pickup_datetime", TS, TS),
        Column("lpep_dropoff_datetime", TS, TS),
        Column("store_and_fwd_flag", STRING, STRING),
        Column("RatecodeID", STRING, BIGINT),
        Column("PULocationID", STRING, BIGINT),
        Column("DOLocationID", STRING, BIGINT),
        Column("passenger_count", INT, BIGINT),
        Column("trip_distance", DOUBLE, DOUBLE),
        _money("fare_amount"),
        _money("extra"),
        _money("mta_tax"),
        _money("tip_amount"),
        _money("tolls_amount"),
        _money("ehail_fee"),
        _money("improvement_surcharge"),
        _money("total_amount"),
        Column("payment_type", INT, BIGINT),
        Column("trip_type", INT, BIGINT),
        _money("congestion_surcharge"),
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    fingerprint=("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                 "PULocationID", "DOLocationID", "fare_amount", "trip_distance"),
)

DATASETS = {"yellow": YELLOW, "green": GREEN}

# Zone lookup as the lookup file carries it.
ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", BIGINT),
    T.StructField("Borough", STRING),
    T.StructField("Zone", STRING),
    T.StructField("service_zone", STRING),
])


def dataset(name: str) -> DatasetSpec:
    try:
        return DATASETS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {sorted(DATASETS)}") from None
