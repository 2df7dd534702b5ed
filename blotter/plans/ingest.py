"""Load jobs: windowed batches, backfills, snapshot refreshes and the scheduled refresh.

Batches land in a lake folder partitioned by window key and load id. Nothing
stored is ever deleted: reloading a window adds a newer load of it, and readers
(``current_batches``) see only the newest verified load of each window, so a reload
replaces the window's batch, an empty window adds nothing and keeps its earlier
batch, and other windows stay untouched. Every non-empty batch gets a manifest
row (earliest and latest time, row count, label), and the count read back from
storage is checked against the rows written.

Lake layout under ``lake_dir``: ``landed/{dataset}`` (``window_id=W/load_id=L``),
``manifest/{dataset}`` (appended rows), ``snapshots/{name}/version=N``.
Without ``lake_dir`` a fresh folder under the shared checkpoint folder is used.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter.operators.batches import batch_manifest, cap_per_group, current_batches, land_batches, snapshot_label
from blotter.plans import prepared
from blotter.schemas import ARREST_ANALYSED, ARRESTS, CRIME_ANALYSED, CRIME_REPORTS, INDICATOR_COLUMNS, INDICATORS
from blotter.session import run_dir
from blotter.sources.geojson import parse_area_shapes, read_features, write_features
from blotter.sources.tables import read_table, stored
from blotter.sources.versioned import new_load_id, next_version_path, path_exists

# Default windows of the single-window loads (start, end, cap): recent crimes, and
# the tail of the arrest history.
CRIME_WINDOW = (dt.datetime(2024, 1, 1), dt.datetime(2024, 11, 27), None)
ARREST_WINDOW = (dt.datetime(2024, 11, 27, 14, 0, 0), dt.datetime(2024, 12, 31, 14, 23, 40), 60000)

# dataset -> (time column, record key, analysed columns)
DATASETS = {
    "crimes": ("date", "id", CRIME_ANALYSED),
    "arrests": ("arrest_date", "cb_no", ARREST_ANALYSED),
}

def _lake(spark: SparkSession, lake_dir: str | None, job: str) -> str:
    return (lake_dir or run_dir(spark, job)).rstrip("/")


def _rows(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    return prepared.crimes(spark, base_dir) if dataset == "crimes" else prepared.arrests(spark, base_dir)


def window_key(start: dt.datetime, end: dt.datetime) -> int:
    """A stable 63-bit key of an ad-hoc window, so reloading it replaces its batch."""
    digest = hashlib.blake2b(f"{start.isoformat()}/{end.isoformat()}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") & ((1 << 63) - 1)


def month_number(time: Column | str) -> Column:
    return F.year(time) * 12 + F.month(time)


def window_rows(rows: DataFrame, windows: DataFrame, time_col: str) -> DataFrame:
    """Rows of every window (``start_at <= time <= end_at``) with its id and cap.

    A row on a shared boundary belongs to both windows. Windows are spread over the
    months they touch and meet the rows of those months only.
    """
    months = F.explode(F.sequence(month_number("start_at"), month_number("end_at")))
    w = (windows.filter("start_at <= end_at").select("window_id", "start_at", "end_at", "max_records")
         .withColumn("_month", months))
    inside = F.col(time_col).between(F.col("start_at"), F.col("end_at"))
    return (rows.withColumn("_month", month_number(time_col)).join(w, "_month").filter(inside)
            .drop("_month", "start_at", "end_at"))


def window_batches(rows: DataFrame, windows: DataFrame, time_col: str, key: str) -> DataFrame:
    """Rows of every window, capped per window.

    The rows are stored once, as the caps count them before they choose; caps keep a
    deterministic pseudo-random subset, computed without gathering a window into one task.
    """
    tagged = window_rows(rows, windows, time_col)
    return cap_per_group(stored(tagged, "window_rows"), "window_id", "max_records", [key]).drop("max_records")


def land_and_verify(spark: SparkSession, batches: DataFrame, lake: str, dataset: str,
                    time_col: str, batch_key: str = "window_id",
                    source: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land batches keyed by ``batch_key`` as one new load; return (rows landed, manifest).

    The source is computed once: the write itself observes how many rows it wrote.
    The manifest (one row per batch) is then built from this load's rows read back and
    must account for exactly the rows written, or the job fails before it joins the lake's
    manifest. It stays a table however many batches there are.
    """
    path = f"{lake}/landed/{dataset}"
    load_id = new_load_id()
    written = Observation(f"landed_{dataset}_{uuid.uuid4().hex}")
    land_batches(batches.observe(written, F.count(F.lit(1)).alias("n")), path, batch_key, load_id)
    n_written = written.get["n"]
    schema = StructType([f for f in batches.schema.fields if f.name != batch_key]
                        + [StructField(batch_key, LongType(), True)])
    full = StructType(list(schema.fields) + [StructField("load_id", StringType(), True)])
    if not n_written:
        empty = spark.createDataFrame([], schema)
        return empty, batch_manifest(empty, batch_key, time_col, source or dataset)
    landed = spark.read.schema(full).parquet(path).filter(F.col("load_id") == load_id).drop("load_id")
    manifest = stored(batch_manifest(landed, batch_key, time_col, source or dataset), "batch_manifest")
    n_read = manifest.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    if n_read != n_written:
        raise RuntimeError(f"read back {n_read} rows, wrote {n_written}")
    (manifest.withColumn("load_id", F.lit(load_id)).withColumn("landed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{lake}/manifest/{dataset}"))
    return landed, manifest


def landed_batches(spark: SparkSession, lake_dir: str, dataset: str) -> DataFrame:
    """The current batch of every window landed for a dataset: the newest verified load per
    window, with the record key and the analysed columns; no rows before the first load."""
    _, key, columns = DATASETS[dataset]
    source = {f.name: f for f in (CRIME_REPORTS.fields if dataset == "crimes" else ARRESTS.fields)}
    window = StructField("window_id", LongType(), True)
    schema = StructType([source[c] for c in (key, *columns)] + [window])
    lake = lake_dir.rstrip("/")
    if not path_exists(spark, f"{lake}/manifest/{dataset}"):
        return spark.createDataFrame([], schema)
    loads = StructType([window, StructField("load_id", StringType(), True)])
    manifest = spark.read.schema(loads).parquet(f"{lake}/manifest/{dataset}")
    return current_batches(spark, f"{lake}/landed/{dataset}", manifest, schema, "window_id")


def land_window(spark: SparkSession, records: DataFrame, dataset: str, start: dt.datetime, end: dt.datetime,
                max_records: int | None, lake_dir: str | None) -> DataFrame:
    """Land the records of one closed window as a batch of their dataset; return its analysed columns."""
    time_col, key, columns = DATASETS[dataset]
    rows = records.select(F.lit(window_key(start, end)).alias("window_id"), key, *columns)
    first, last = (F.lit(at.isoformat(" ")).cast("timestamp_ntz") for at in (start, end))
    batch = rows.filter(F.col(time_col).between(first, last))
    if max_records is not None:
        batch = cap_per_group(batch, "window_id", F.lit(max_records), [key])
    landed, _ = land_and_verify(spark, batch, _lake(spark, lake_dir, dataset), dataset, time_col)
    return landed.select(*columns)


def crime_window_ingest(spark: SparkSession, base_dir: str, start: dt.datetime = CRIME_WINDOW[0],
                        end: dt.datetime = CRIME_WINDOW[1], max_records: int | None = CRIME_WINDOW[2],
                        lake_dir: str | None = None) -> DataFrame:
    """Land one closed date window of quality-tested current crimes as a replaceable batch.

    Returns the ten analysed columns of the rows as read back from the lake.
    """
    return land_window(spark, _rows(spark, base_dir, "crimes"), "crimes", start, end, max_records, lake_dir)


def arrest_window_ingest(spark: SparkSession, base_dir: str, start: dt.datetime = ARREST_WINDOW[0],
                         end: dt.datetime = ARREST_WINDOW[1], max_records: int | None = ARREST_WINDOW[2],
                         lake_dir: str | None = None) -> DataFrame:
    """Land one closed window of complete arrests (parsed times) as a replaceable batch."""
    return land_window(spark, _rows(spark, base_dir, "arrests"), "arrests", start, end, max_records, lake_dir)


def load_window_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a backfill of the load windows would miss, cut off or load twice.

    Per window of crimes or arrests: its records, how many of them exceed its cap and how many
    also lie in another window. A row without window_id counts the dataset's records in no window.
    """
    windows = read_table(spark, base_dir, "ingest_windows").filter(F.col("dataset").isin(*DATASETS))
    # Records of one time share their windows, so times are counted before they meet them.
    times = reduce(DataFrame.unionByName, [
        _rows(spark, base_dir, dataset).groupBy(F.col(time_col).alias("_at")).agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(dataset).alias("dataset"), "_at", "_n", month_number("_at").alias("_month")).filter("_at is not null")
        for dataset, (time_col, _, _) in DATASETS.items()])
    spans = windows.filter("start_at <= end_at").select(
        "dataset", "window_id", "start_at", "end_at", F.explode(F.sequence(month_number("start_at"), month_number("end_at"))).alias("_month"))
    inside = [times[c] == spans[c] for c in ("dataset", "_month")] + [F.col("_at").between(F.col("start_at"), F.col("end_at"))]
    placed = times.join(spans, inside, "left").groupBy(times["dataset"], "_at", "_n").agg(F.collect_list("window_id").alias("_windows"))
    counts = placed.select("dataset", F.explode_outer("_windows").alias("window_id"), "_n", F.when(F.size("_windows") > 1, F.col("_n")).alias("_shared"))
    outside = spark.createDataFrame([(dataset,) for dataset in DATASETS], "dataset string").select(
        "dataset", F.lit(None).cast("long").alias("window_id"), F.lit(None).cast("long").alias("max_records"))
    # Every window counts, also an empty one.
    rows = windows.select("dataset", "window_id", "max_records").unionByName(outside).withColumns({"_n": F.lit(0), "_shared": F.lit(0)})
    return (rows.unionByName(counts, allowMissingColumns=True).groupBy("dataset", "window_id")
            .agg(F.sum("_n").alias("n_records"), F.max("max_records").alias("_cap"), F.sum("_shared").alias("n_shared"))
            .select("dataset", "window_id", "n_records", F.greatest(F.lit(0), F.coalesce(F.col("n_records") - F.col("_cap"), F.lit(0))).alias("n_over_cap"), "n_shared")
            .orderBy("dataset", F.col("window_id").asc_nulls_last()))


def _backfill(spark: SparkSession, base_dir: str, dataset: str, lake_dir: str | None) -> tuple[DataFrame, DataFrame]:
    time_col, key, columns = DATASETS[dataset]
    windows = read_table(spark, base_dir, "ingest_windows").filter(F.col("dataset") == dataset)
    rows = _rows(spark, base_dir, dataset).select(key, *columns)
    batches = window_batches(rows, windows, time_col, key).select("window_id", key, *columns)
    landed, manifest = land_and_verify(spark, batches, _lake(spark, lake_dir, f"{dataset}_backfill"), dataset,
                                       time_col)
    return landed.select("window_id", key, *columns), manifest


def crime_yearly_backfill(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One capped batch of quality-tested crimes per crimes window of the window table."""
    return _backfill(spark, base_dir, "crimes", lake_dir)[0]


def arrest_yearly_backfill(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One capped batch of complete arrests per arrests window of the window table."""
    return _backfill(spark, base_dir, "arrests", lake_dir)[0]


def crime_batch_manifest(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Manifest of the crime backfill: per landed window, earliest and latest date, rows, label."""
    return _backfill(spark, base_dir, "crimes", lake_dir)[1].orderBy("window_id")


def recent_windows(windows: DataFrame) -> DataFrame:
    """Per dataset, the window with the latest end (ties: the larger id)."""
    w = Window.partitionBy("dataset").orderBy(F.col("end_at").desc(), F.col("window_id").desc())
    return windows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def recent_window_refresh(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The scheduled load: land the most recent window of crimes and of arrests.

    Returns one row per dataset whose batch is non-empty: window, rows landed and
    the earliest and latest occurrence or arrest time among them.
    """
    lake = _lake(spark, lake_dir, "recent_refresh")
    recent = recent_windows(read_table(spark, base_dir, "ingest_windows"))
    reports = []
    for dataset, (time_col, key, columns) in DATASETS.items():
        rows = _rows(spark, base_dir, dataset).select(key, *columns)
        batches = window_batches(rows, recent.filter(F.col("dataset") == dataset), time_col, key)
        _, manifest = land_and_verify(spark, batches.select("window_id", key, *columns), lake, dataset, time_col)
        reports.append(manifest.select(F.lit(dataset).alias("dataset"), "window_id", "n_rows",
                                       F.col("min_date").alias("min_time"), F.col("max_date").alias("max_time")))
    return reports[0].unionByName(reports[1])


def indicator_snapshot_refresh(spark: SparkSession, base_dir: str, loaded_at: dt.datetime | None = None,
                               label: str = "socio_econ_indicators", lake_dir: str | None = None) -> DataFrame:
    """Reload the indicator table in full with integer area keys, replacing the snapshot.

    The snapshot is written as the next version of ``snapshots/indicators`` (readers
    take the newest). A manifest row records the label
    '{label}-{yyyy-MM-dd-HH:mm}_{n}_rows.csv', the load time and the row count. The
    label may hold a colon; stored paths never do.
    """
    lake = _lake(spark, lake_dir, "indicator_snapshot")
    path = next_version_path(spark, f"{lake}/snapshots/indicators")
    prepared.indicators(spark, base_dir).write.mode("errorifexists").parquet(path)
    snapshot = spark.read.schema(INDICATORS).parquet(path)
    when = F.lit(loaded_at or dt.datetime.now().replace(second=0, microsecond=0)).cast("timestamp_ntz")
    manifest = snapshot.agg(F.count(F.lit(1)).alias("n_rows")).select(
        snapshot_label(label, when, F.col("n_rows")).alias("label"), when.alias("loaded_at"), "n_rows")
    manifest.write.mode("append").parquet(f"{lake}/manifest/indicators")
    return snapshot.select(*INDICATOR_COLUMNS)


def disadvantaged_area_refresh(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Reload the disadvantaged-area shapes, one GeoJSON feature per line, as the next
    version of the stored copy.

    Returns the stored features read back: id, properties, geometry type and
    uniformly nested polygons (NULL for features without geometry).
    """
    lake = _lake(spark, lake_dir, "area_snapshot")
    path = next_version_path(spark, f"{lake}/snapshots/disadvantaged_areas")
    write_features(parse_area_shapes(read_table(spark, base_dir, "area_shapes")), path)
    return read_features(spark, path)


# Reference SQL (DuckDB): the uncapped default window, and the snapshot as stored.
CRIME_WINDOW_INGEST_SQL = prepared.PREPARED_SQL + """
SELECT case_number, date, primary_type, description, location_description, arrest, district, community_area,
       latitude, longitude
FROM crimes WHERE date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-27 00:00:00'
"""

LOAD_WINDOW_AUDIT_SQL = prepared.PREPARED_SQL + """
, records AS (SELECT 'crimes' AS dataset, id AS key, date AS at FROM crimes WHERE date IS NOT NULL
              UNION ALL SELECT 'arrests', cb_no, arrest_date FROM arrests),
placed AS (SELECT r.dataset, w.window_id, count(w.window_id) OVER (PARTITION BY r.dataset, r.key) AS n_windows
           FROM records r LEFT JOIN ingest_windows w ON w.dataset = r.dataset AND r.at BETWEEN w.start_at AND w.end_at),
listed AS (SELECT dataset, window_id, max_records FROM ingest_windows WHERE dataset IN ('crimes', 'arrests')
           UNION ALL VALUES ('crimes', NULL, NULL), ('arrests', NULL, NULL))
SELECT l.dataset, l.window_id, count(p.dataset) AS n_records, greatest(0, coalesce(count(p.dataset) - l.max_records, 0)) AS n_over_cap,
       count(*) FILTER (WHERE p.n_windows > 1) AS n_shared
FROM listed l LEFT JOIN placed p ON p.dataset = l.dataset AND p.window_id IS NOT DISTINCT FROM l.window_id
GROUP BY l.dataset, l.window_id, l.max_records ORDER BY 1, 2 NULLS LAST
"""

INDICATOR_SNAPSHOT_REFRESH_SQL = prepared.INDICATORS_SQL
