"""Data-quality and lineage reports over the landed trip tables.

They answer what a monthly load would do with a file before running it:
which rows are dated outside their file's month, which repeat, which
fingerprints collide, which corrections an insert-only merge would drop,
which fields are NULL, tokens or padded, and which files the strict
positional reader would reject.

Every report is a partial aggregation over the trip table. Where rows must
be compared with the first file holding their fingerprint, the per-id
minimum is aggregated first (one row per id) and joined back, so a
fingerprint shared by a third of the rows is combined map-side and split by
adaptive skew handling rather than gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions import file_month, outside_file_month, parse_timestamp, row_fingerprint
from fareway.functions.typing import is_null_token
from fareway.operators.joins import broadcast_if_small
from fareway.plans.loads import file_verdicts
from fareway.schemas import GREEN, YELLOW, DatasetSpec
from fareway.sinks.tables import read_current, replace_table
from fareway.sources.tables import green_trips, taxi_zones, yellow_trips

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


# --- fingerprints -----------------------------------------------------------------

def green_fingerprint() -> Column:
    """``unique_row_id`` of a typed green row (ids as digits, doubles in shortest text)."""
    types = {c.name: (T.StringType() if c.name in ("VendorID", "PULocationID", "DOLocationID")
                      else c.refresh) for c in GREEN.columns}
    return row_fingerprint([(name, types[name]) for name in GREEN.fingerprint])


def with_fingerprint(trips: DataFrame) -> DataFrame:
    return trips.withColumn("unique_row_id", green_fingerprint())


def fingerprints(trips: DataFrame) -> DataFrame:
    return with_fingerprint(trips).select(
        "source_file", "VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID",
        "fare_amount", "trip_distance", "tip_amount", "unique_row_id")


def trip_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The merge identity of every green trip, with its identifying fields."""
    return fingerprints(green_trips(spark, folder))


GREEN_ID_SQL = """md5(concat_ws('', COALESCE(CAST(VendorID AS VARCHAR), ''),
  COALESCE(CAST(lpep_pickup_datetime AS VARCHAR), ''), COALESCE(CAST(lpep_dropoff_datetime AS VARCHAR), ''),
  COALESCE(CAST(PULocationID AS VARCHAR), ''), COALESCE(CAST(DOLocationID AS VARCHAR), ''),
  COALESCE(regexp_replace(CAST(fare_amount AS VARCHAR), '\\.0$', ''), ''),
  COALESCE(regexp_replace(CAST(trip_distance AS VARCHAR), '\\.0$', ''), '')))"""

TRIP_FINGERPRINTS_SQL = f"""
SELECT source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID,
       DOLocationID, fare_amount, trip_distance, tip_amount, {GREEN_ID_SQL} AS unique_row_id
FROM green_trips
"""

# Every green column but the file name: the content two rows must share to be "identical".
GREEN_CONTENT = [c.name for c in GREEN.columns]


def file_names(df: DataFrame) -> list[str]:
    """The distinct monthly file names of a trip table, in merge (name) order.

    One name per monthly file reaches the driver; the list lets per-id
    minimums run over small integer ordinals in hash aggregations.
    """
    return sorted(r[0] for r in df.select("source_file").distinct().collect() if r[0] is not None)


def with_file_ordinal(df: DataFrame, names: list[str]) -> DataFrame:
    """Add ``ordinal``, the 1-based merge position of each row's ``source_file``.

    The name-to-ordinal table has one row per monthly file, so it is
    broadcast: a hash lookup per row, whatever the number of files.
    """
    ordinals = df.sparkSession.createDataFrame(
        [(n, i) for i, n in enumerate(names, 1)], "source_file string, ordinal int")
    return df.join(F.broadcast(ordinals), "source_file")


def name_of(ordinal: Column, names: list[str]) -> Column:
    """The file name at a 1-based ordinal (an index into a literal array)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), ordinal)


def first_files(with_ids: DataFrame) -> DataFrame:
    """One row per id: the smallest ``source_file`` holding it (files merge in name order)."""
    names = file_names(with_ids)
    firsts = with_file_ordinal(with_ids, names).groupBy("unique_row_id").agg(
        F.min("ordinal").alias("__first"))
    return firsts.select("unique_row_id", name_of(F.col("__first"), names).alias("first_file"))


def collisions(trips: DataFrame) -> DataFrame:
    """Ids whose rows differ somewhere besides the file name, with row, variant and file counts.

    Two aggregations: per (id, content) the rows and the set of files (at most
    one entry per monthly file), then per id. A fingerprint repeated on a third
    of all rows is still one variant with a bounded file set.
    """
    g = with_fingerprint(trips)
    per_variant = g.groupBy("unique_row_id", *GREEN_CONTENT).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("source_file").alias("fs"))
    per_id = (per_variant.groupBy("unique_row_id")
                         .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"),
                              F.array_distinct(F.flatten(F.collect_list("fs"))).alias("fs"))
                         .where(F.col("variants") > 1))
    return per_id.select(
        "unique_row_id", F.col("rows").cast("bigint").alias("rows"),
        F.col("variants").cast("bigint").alias("variants"),
        F.size("fs").cast("bigint").alias("files"), F.array_min("fs").alias("first_file"))


def fingerprint_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints shared by rows that differ in some column other than the file name."""
    return collisions(green_trips(spark, folder))


_GREEN_CONTENT_SQL = ", ".join(GREEN_CONTENT)

FINGERPRINT_COLLISIONS_SQL = f"""
WITH g AS (SELECT *, {GREEN_ID_SQL} AS unique_row_id FROM green_trips),
v AS (SELECT unique_row_id, COUNT(*) AS variants, SUM(n) AS rows
      FROM (SELECT unique_row_id, {_GREEN_CONTENT_SQL}, COUNT(*) AS n FROM g
            GROUP BY unique_row_id, {_GREEN_CONTENT_SQL}) x
      GROUP BY unique_row_id HAVING COUNT(*) > 1)
SELECT v.unique_row_id, CAST(v.rows AS BIGINT) AS rows, CAST(v.variants AS BIGINT) AS variants,
       COUNT(DISTINCT g.source_file) AS files, MIN(g.source_file) AS first_file
FROM v JOIN g ON g.unique_row_id = v.unique_row_id
GROUP BY v.unique_row_id, v.rows, v.variants
"""


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def dropped_corrections(trips: DataFrame) -> DataFrame:
    """Rows a merge in file order drops that differ from every row of the id's first file."""
    g = with_fingerprint(trips)
    firsts = first_files(g)
    tagged = g.join(firsts, "unique_row_id")
    dropped = tagged.where(F.col("source_file") != F.col("first_file"))
    originals = (tagged.where(F.col("source_file") == F.col("first_file"))
                       .select("unique_row_id", *GREEN_CONTENT).distinct())
    # The id is an ordinary equi-key; the content columns compare NULL-safely.
    cond = _null_safe_on(dropped, originals, ["unique_row_id", *GREEN_CONTENT])
    changed = dropped.join(originals, cond, "left_anti")
    return changed.select("source_file", "unique_row_id", "first_file", "tip_amount", "total_amount")


def corrections_dropped_by_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Rows an insert-only monthly merge silently drops although their values changed."""
    return dropped_corrections(green_trips(spark, folder))


_NS_MATCH = " AND ".join(f"o.{c} IS NOT DISTINCT FROM d.{c}" for c in GREEN_CONTENT)

CORRECTIONS_DROPPED_BY_MERGE_SQL = f"""
WITH g AS (SELECT *, {GREEN_ID_SQL} AS unique_row_id FROM green_trips),
f AS (SELECT unique_row_id, MIN(source_file) AS first_file FROM g GROUP BY 1),
t AS (SELECT g.*, f.first_file FROM g JOIN f USING (unique_row_id))
SELECT d.source_file, d.unique_row_id, d.first_file, d.tip_amount, d.total_amount
FROM t d
WHERE d.source_file <> d.first_file
  AND NOT EXISTS (SELECT 1 FROM t o WHERE o.source_file = o.first_file
                  AND o.unique_row_id = d.unique_row_id AND {_NS_MATCH})
"""


def merge_outcomes(trips: DataFrame) -> DataFrame:
    g = with_fingerprint(trips)
    names = file_names(g)
    pairs = with_file_ordinal(g, names).groupBy("unique_row_id", "ordinal").agg(
        F.count(F.lit(1)).alias("n"))
    # An id appears in at most one pair per file, so each window group is
    # bounded by the number of files, whatever the id's row count.
    by_id = Window.partitionBy("unique_row_id")
    pairs = pairs.withColumn("first", F.col("ordinal") == F.min("ordinal").over(by_id)).withColumn(
        "source_file", name_of(F.col("ordinal"), names))
    out = pairs.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("first"), F.col("n")).otherwise(0)).alias("kept_rows"),
        F.count(F.when(F.col("first"), 1)).alias("new_ids"))
    return out.select("source_file", F.col("rows").cast("bigint"), F.col("kept_rows").cast("bigint"),
                      (F.col("rows") - F.col("kept_rows")).cast("bigint").alias("dropped_rows"),
                      "new_ids")


def merge_outcome_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per green file: rows an insert-only merge in file order keeps and drops."""
    return merge_outcomes(green_trips(spark, folder))


MERGE_OUTCOME_BY_FILE_SQL = f"""
WITH g AS (SELECT source_file, {GREEN_ID_SQL} AS unique_row_id FROM green_trips),
f AS (SELECT unique_row_id, MIN(source_file) AS first_file FROM g GROUP BY 1)
SELECT g.source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE g.source_file = f.first_file) AS kept_rows,
       COUNT(*) FILTER (WHERE g.source_file <> f.first_file) AS dropped_rows,
       COUNT(DISTINCT g.unique_row_id) FILTER (WHERE g.source_file = f.first_file) AS new_ids
FROM g JOIN f USING (unique_row_id) GROUP BY 1
"""


def unseen_rows(trips: DataFrame, file_name: str = "green_tripdata_2025-12.csv") -> DataFrame:
    g = with_fingerprint(trips)
    source = g.where(F.col("source_file") == file_name)
    earlier = g.where(F.col("source_file") < file_name).select("unique_row_id").distinct()
    return source.join(earlier, "unique_row_id", "left_anti").select(
        "source_file", "unique_row_id", "VendorID", PICKUP, DROPOFF, "PULocationID",
        "DOLocationID", "fare_amount", "trip_distance", "tip_amount", "total_amount")


def unseen_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the 2025-12 green file whose fingerprint no earlier file holds."""
    return unseen_rows(green_trips(spark, folder))


UNSEEN_TRIP_ROWS_SQL = f"""
WITH g AS (SELECT *, {GREEN_ID_SQL} AS unique_row_id FROM green_trips)
SELECT source_file, unique_row_id, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID, fare_amount, trip_distance, tip_amount, total_amount
FROM g s WHERE s.source_file = 'green_tripdata_2025-12.csv'
  AND NOT EXISTS (SELECT 1 FROM g t WHERE t.source_file < 'green_tripdata_2025-12.csv'
                  AND t.unique_row_id = s.unique_row_id)
"""


# --- rows outside their month, repeats -----------------------------------------------

def _late_counts(df: DataFrame, pickup: Column) -> DataFrame:
    kind = outside_file_month(pickup, F.col("source_file"))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(kind == "late", 1)).alias("before_month"),
        F.count(F.when(kind == "early", 1)).alias("after_month"),
        F.count(F.when(pickup.isNull(), 1)).alias("no_pickup"))


def late_rows(yellow_raw: DataFrame, green: DataFrame) -> DataFrame:
    return _late_counts(yellow_raw, parse_timestamp(F.col("tpep_pickup_datetime"))).unionByName(
        _late_counts(green, F.col(PICKUP)))


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: rows picked up before, after, or without a time relative to its month."""
    return late_rows(yellow_trips(spark, folder), green_trips(spark, folder))


def _sql_month(col: str) -> str:
    return f"CAST(regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})\\.', 1) || '-01' AS DATE)"


LATE_ROWS_BY_FILE_SQL = f"""
WITH u AS (
  SELECT source_file, TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS p FROM yellow_trips
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_trips)
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(p AS DATE) < {_sql_month('x')}) AS before_month,
       COUNT(*) FILTER (WHERE CAST(p AS DATE) >= {_sql_month('x')} + INTERVAL 1 MONTH) AS after_month,
       COUNT(*) FILTER (WHERE p IS NULL) AS no_pickup
FROM u GROUP BY 1
"""


def _duplicates(df: DataFrame) -> DataFrame:
    # Grouping by every column is NULL-safe; repeats combine map-side.
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_groups"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_copies"))


def duplicates_by_file(yellow_raw: DataFrame, green: DataFrame) -> DataFrame:
    return _duplicates(yellow_raw).unionByName(_duplicates(green))


def duplicate_rows_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: rows repeating another row of the same file exactly."""
    return duplicates_by_file(yellow_trips(spark, folder), green_trips(spark, folder))


DUPLICATE_ROWS_IN_FILES_SQL = """
WITH c AS (SELECT source_file, n FROM (SELECT *, COUNT(*) AS n FROM yellow_trips GROUP BY ALL) y
           UNION ALL
           SELECT source_file, n FROM (SELECT *, COUNT(*) AS n FROM green_trips GROUP BY ALL) g)
SELECT source_file, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups,
       CAST(SUM(n - 1) AS BIGINT) AS extra_copies
FROM c GROUP BY 1
"""


# --- zones ---------------------------------------------------------------------------

def unknown_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    ids = broadcast_if_small(zones.select(F.col("LocationID").alias("__id")).distinct())
    rows = trips.select("source_file", "PULocationID", "DOLocationID")
    rows = (rows.join(ids.withColumnRenamed("__id", "__pu"), F.col("PULocationID") == F.col("__pu"), "left")
                .join(ids.withColumnRenamed("__id", "__do"), F.col("DOLocationID") == F.col("__do"), "left"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("PULocationID").isNull(), 1)).alias("pu_null"),
        F.count(F.when(F.col("PULocationID").isNotNull() & F.col("__pu").isNull(), 1)).alias("pu_unmatched"),
        F.count(F.when(F.col("DOLocationID").isNull(), 1)).alias("do_null"),
        F.count(F.when(F.col("DOLocationID").isNotNull() & F.col("__do").isNull(), 1)).alias("do_unmatched"))


def unknown_location_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per green file: trips whose pickup or dropoff zone id is missing or unknown."""
    return unknown_locations(green_trips(spark, folder), taxi_zones(spark, folder))


UNKNOWN_LOCATION_TRIPS_SQL = """
SELECT source_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE PULocationID IS NULL) AS pu_null,
  COUNT(*) FILTER (WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS pu_unmatched,
  COUNT(*) FILTER (WHERE DOLocationID IS NULL) AS do_null,
  COUNT(*) FILTER (WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS do_unmatched
FROM green_trips GROUP BY 1
"""


def name_conflicts(zones: DataFrame) -> DataFrame:
    normal = F.lower(F.regexp_replace(F.col("Zone"), r"^\s+|\s+$", ""))
    rows = zones.where(F.col("Zone").isNotNull()).select(
        normal.alias("normal_name"), "LocationID", "Zone")
    out = rows.groupBy("normal_name").agg(
        F.array_sort(F.collect_set("LocationID")).alias("ids"),
        F.array_sort(F.collect_set("Zone")).alias("spellings"))
    return out.where(F.size("ids") > 1)


def zone_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names held by several ids or spelled several ways."""
    return name_conflicts(taxi_zones(spark, folder))


ZONE_NAME_CONFLICTS_SQL = """
SELECT lower(regexp_replace(Zone, '^\\s+|\\s+$', '', 'g')) AS normal_name,
       list_sort(list_distinct(list(LocationID))) AS ids,
       list_sort(list_distinct(list(Zone))) AS spellings
FROM taxi_zones WHERE Zone IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT LocationID) > 1
"""


# --- NULLs, tokens, strict validity -----------------------------------------------------

def _unpivot_counts(wide: DataFrame, keys: list[str], columns: list[str],
                    measures: list[str]) -> DataFrame:
    """Turn ``{measure}__{column}`` columns into one row per column."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"{m}__{c}").alias(m) for m in measures]) for c in columns]
    exploded = wide.select(*keys, F.explode(F.array(*structs)).alias("__c"))
    return exploded.select(*keys, "__c.column_name", *[f"__c.{m}" for m in measures])


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    columns = [c for c in df.columns if c != "source_file"]
    wide = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_count__{c}") for c in columns])
    long = _unpivot_counts(wide, ["source_file", "rows"], columns, ["null_count"])
    return long.select(F.lit(table_name).alias("table_name"), "source_file", "column_name",
                       "rows", "null_count")


def null_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip table, file and column: the number of NULL values."""
    return null_counts(yellow_trips(spark, folder), "yellow_trips").unionByName(
        null_counts(green_trips(spark, folder), "green_trips"))


def token_counts(yellow_raw: DataFrame) -> DataFrame:
    columns = [c for c in yellow_raw.columns if c != "source_file"]
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"null_fields__{c}"),
            F.count(F.when(v == "", 1)).alias(f"empty_fields__{c}"),
            F.count(F.when(is_null_token(v, include_empty=False), 1)).alias(f"token_fields__{c}"),
            F.count(F.when((v != "") & v.rlike(r"^[ \t]|[ \t]$"), 1)).alias(f"padded_fields__{c}"),
        ]
    wide = yellow_raw.agg(*aggs)
    return _unpivot_counts(wide, [], columns,
                           ["null_fields", "empty_fields", "token_fields", "padded_fields"])


def na_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per yellow column: NULL, empty, missing-value-token and blank-padded field counts."""
    return token_counts(yellow_trips(spark, folder))


def strict_validation(raw: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    verdicts = file_verdicts(raw, spec)
    return verdicts.select("source_file", "valid", "bad_rows", "bad_columns")


def strict_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Which yellow files the strict positional load would reject, and the columns to blame."""
    return strict_validation(yellow_trips(spark, folder))


# --- quarantine -------------------------------------------------------------------------

QUARANTINE_COLUMNS = ["source_file", "VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID",
                      "trip_distance", "fare_amount", "total_amount"]


def reasons(trips: DataFrame) -> Column:
    """Reason codes of a green row, in a fixed order; empty when the row is clean."""
    p, d = F.col(PICKUP), F.col(DROPOFF)
    dist, fare, total = F.col("trip_distance"), F.col("fare_amount"), F.col("total_amount")
    start = file_month(F.col("source_file"))
    checks = [
        ("pickup_missing", p.isNull() | d.isNull()),
        ("dropoff_before_pickup", d < p),
        ("distance_missing", dist.isNull()),
        ("distance_negative", dist < 0),
        ("distance_100_or_more", dist >= 100),
        ("fare_negative", fare < 0),
        ("total_missing", total.isNull()),
        ("pickup_outside_file_month",
         (p.cast("date") < start) | (p.cast("date") >= F.add_months(start, 1))),
    ]
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    # The codes are distinct, so removing NULLs with array_except keeps their order.
    return F.array_except(tagged, F.array(F.lit(None).cast("string")))


def tag_reasons(trips: DataFrame) -> DataFrame:
    """Every row with its reason codes and its side (``clean`` or ``quarantine``)."""
    tagged = trips.withColumn("reasons", reasons(trips))
    return tagged.withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine")))


def split_quarantine(spark: SparkSession, trips: DataFrame, target: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons) in one pass; return the quarantine.

    Each run writes a new version of the table at ``target``, partitioned by
    ``status``: ``status=clean`` is the clean table (its rows unchanged,
    ``reasons`` empty) and ``status=quarantine`` the quarantine. One scan of
    the trips feeds both.
    """
    version = replace_table(tag_reasons(trips), target, partition_by=["status"])
    quarantined = spark.read.parquet(version).where(F.col("status") == "quarantine")
    return quarantined.select(*QUARANTINE_COLUMNS, "reasons")


def clean_rows(spark: SparkSession, target: str) -> DataFrame:
    """The clean side of the newest quarantine split at ``target``."""
    return (read_current(spark, target).where(F.col("status") == "clean")
            .drop("status", "reasons"))


QUARANTINE_SQL = """
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL THEN 'pickup_missing' END,
    CASE WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'dropoff_before_pickup' END,
    CASE WHEN trip_distance IS NULL THEN 'distance_missing' END,
    CASE WHEN trip_distance < 0 THEN 'distance_negative' END,
    CASE WHEN trip_distance >= 100 THEN 'distance_100_or_more' END,
    CASE WHEN fare_amount < 0 THEN 'fare_negative' END,
    CASE WHEN total_amount IS NULL THEN 'total_missing' END,
    CASE WHEN CAST(lpep_pickup_datetime AS DATE) < CAST(regexp_extract(source_file, '_(\\d{4}-\\d{2})\\.', 1) || '-01' AS DATE)
           OR CAST(lpep_pickup_datetime AS DATE) >= CAST(regexp_extract(source_file, '_(\\d{4}-\\d{2})\\.', 1) || '-01' AS DATE) + INTERVAL 1 MONTH
         THEN 'pickup_outside_file_month' END], lambda x: x IS NOT NULL) AS reasons
  FROM green_trips)
SELECT source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID,
       DOLocationID, trip_distance, fare_amount, total_amount, reasons
FROM r WHERE len(reasons) > 0
"""



# --- the two load paths side by side -----------------------------------------------------

def typing_disagreements(raw: DataFrame, spec: DatasetSpec = YELLOW) -> DataFrame:
    """Per file and column: fields the two load paths read differently.

    ``refresh_nulls`` counts non-NULL texts the name-bound (refresh) reader
    turns into NULL -- missing-value tokens, or text its type cannot hold.
    ``strict_rejects`` counts fields the strict positional (incremental) reader
    rejects, each of which fails its whole file. ``both_differ`` counts fields
    both readers accept but whose values print differently -- an id written
    ``01`` stays text in the strict reader and becomes 1 in the refresh reader.
    """
    from fareway.functions import name_bound_value, strict_valid
    from fareway.functions.typing import strict_value

    columns = list(spec.columns)
    aggs = []
    for c in columns:
        text = F.col(c.name)
        refreshed = name_bound_value(text, c.refresh)
        strict_ok = strict_valid(text, c.incremental)
        strict = strict_value(text, c.incremental)
        differ = (strict_ok & refreshed.isNotNull() & strict.isNotNull()
                  & (refreshed.cast("string") != strict.cast("string")))
        aggs += [
            F.count(F.when(text.isNotNull() & refreshed.isNull(), 1)).alias(f"refresh_nulls__{c.name}"),
            F.count(F.when(~strict_ok, 1)).alias(f"strict_rejects__{c.name}"),
            F.count(F.when(F.coalesce(differ, F.lit(False)), 1)).alias(f"both_differ__{c.name}"),
        ]
    wide = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), *aggs)
    long = _unpivot_counts(wide, ["source_file", "rows"], [c.name for c in columns],
                           ["refresh_nulls", "strict_rejects", "both_differ"])
    return long.select("source_file", "column_name", "rows", "refresh_nulls", "strict_rejects",
                       "both_differ")


def typing_disagreements_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per yellow file and column, how the refresh and incremental readers disagree."""
    return typing_disagreements(yellow_trips(spark, folder))


# --- merging in arrival order -------------------------------------------------------------

def _yellow_ids(yellow_raw: DataFrame) -> DataFrame:
    """Yellow rows with the id the strict incremental load gives them, and file validity."""
    from fareway.plans.loads import staged_rows

    staged = staged_rows(yellow_raw, YELLOW, with_validity=True)
    return staged.select(F.col("filename").alias("source_file"), "unique_row_id", "_valid")


def arrival_outcomes(yellow_raw: DataFrame, green: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landed file name: what loading every file in arrival order adds to its history.

    Files apply in order of first arrival within their dataset (a redelivery
    adds nothing). A file with an invalid field is rejected whole; a row is
    added when its id is in no earlier-arrived accepted file of its dataset;
    all rows of the first such file holding an id are added. Per file:
    ``rows`` (data rows), ``rows_added``, ``status``, ``first_arrived_at`` and
    ``arrivals``. The landed-file list and arrival order are one row per file.
    """
    first = landed.groupBy("file_name", "dataset").agg(
        F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("arrivals"))
    order = Window.partitionBy("dataset").orderBy("first_arrived_at", "file_name")
    files = first.withColumn("ordinal", F.row_number().over(order))
    rows = (_yellow_ids(yellow_raw).withColumn("dataset", F.lit("yellow"))
            .unionByName(with_fingerprint(green).select(
                "source_file", "unique_row_id", F.lit(True).alias("_valid"),
                F.lit("green").alias("dataset"))))
    per_file = rows.groupBy("dataset", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~F.col("_valid"), 1)).alias("bad"))
    sizes = broadcast_if_small(files.select(
        "dataset", F.col("file_name").alias("source_file"), "ordinal"))
    ranked = rows.join(sizes, ["dataset", "source_file"])
    accepted = (per_file.where(F.col("bad") == 0).select("dataset", "source_file"))
    kept_rows = ranked.join(broadcast_if_small(accepted), ["dataset", "source_file"], "left_semi")
    firsts = kept_rows.groupBy("dataset", "unique_row_id").agg(F.min("ordinal").alias("first"))
    added = (kept_rows.join(firsts, ["dataset", "unique_row_id"])
                      .where(F.col("ordinal") == F.col("first"))
                      .groupBy("dataset", "source_file").agg(F.count(F.lit(1)).alias("rows_added")))
    out = (files.join(per_file.withColumnRenamed("source_file", "file_name"), ["dataset", "file_name"], "left")
                .join(added.withColumnRenamed("source_file", "file_name"), ["dataset", "file_name"], "left"))
    rejected = F.coalesce(F.col("bad"), F.lit(0)) > 0
    return out.select(
        "file_name", "dataset", "first_arrived_at", "arrivals",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.when(rejected, F.lit(0)).otherwise(F.coalesce(F.col("rows_added"), F.lit(0)))
         .cast("bigint").alias("rows_added"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"))


def arrival_merge_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows an insert-only merge in arrival order adds, from the tables alone."""
    from fareway.sources.tables import landed_files

    return arrival_outcomes(yellow_trips(spark, folder), green_trips(spark, folder),
                            landed_files(spark, folder))
