"""Jobs that move data through the lake: page scans, merges, unions, CSV landings,
the enriched-case build and the published district results."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.batches import union_by_name_strict
from blotter.operators.joins import attach_indicators, crime_arrest_pairs, pair_counts
from blotter.operators.quality import arrest_quality_filter, crime_quality_filter
from blotter.operators.ranking import sort_desc, top_k
from blotter.operators.timeseries import centered_mean, monthly_counts
from blotter.operators.versions import latest_version
from blotter.plans import ingest, prepared
from blotter.schemas import AREA_INDICATORS, AREA_SHAPES, ARREST_RECORDS, CRIME_ANALYSED, CRIME_COLUMNS, CRIME_REPORTS
from blotter.session import run_dir
from blotter.sources import pages
from blotter.sources.csv_files import read_csv, read_csv_strings, write_csv
from blotter.sources.paged_service import read_service, read_service_features
from blotter.sources.parted import PARTS, merge_parts, read_parts
from blotter.sources.tables import read_table, stored
from blotter.sources.versioned import next_version_path


def _lake(spark: SparkSession, lake_dir: str | None, job: str) -> str:
    return (lake_dir or run_dir(spark, job)).rstrip("/")


def json_records_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed crime records from every successful stored service page."""
    return pages.json_records_scan(read_table(spark, base_dir, "crime_pages"))


def crime_page_fetch(spark: SparkSession, base_dir: str, max_records: int | None = None,
                     page_size: int = 1000) -> DataFrame:
    """Every stored scan of the service read in offset order up to its empty page."""
    return pages.fetch_records(read_table(spark, base_dir, "crime_pages"), max_records, page_size)


def current_crimes_refresh(spark: SparkSession, base_dir: str, lake_dir: str | None = None, parts: int = PARTS) -> DataFrame:
    """Merge all delivered crime records into the current crimes table; return the table.

    With ``base_dir`` as ``lake_dir``, all reports on that folder read the table from then on
    and don't sort out versions themselves. Run this after each delivery.
    """
    table_dir = f"{_lake(spark, lake_dir, 'current_crimes')}/current_crimes"
    return merge_parts(spark, table_dir, read_table(spark, base_dir, "crime_reports"), CRIME_REPORTS, parts=parts)


def crime_record_upsert(spark: SparkSession, base_dir: str, lake_dir: str | None = None, parts: int = PARTS) -> DataFrame:
    """Merge the records of the stored service pages into the current crimes table by id.

    The table lives in the lake (``current_crimes``), split by a hash of the id; the first run
    fills it from the delivered rows. Of every id the newest version stays (on equal versions
    the stored row; updates without an id are dropped). Only parts with a new or newer record
    are written again, so merging the same pages twice writes nothing.
    """
    table_dir = f"{_lake(spark, lake_dir, 'crime_upsert')}/current_crimes"
    return merge_parts(spark, table_dir, json_records_scan(spark, base_dir), CRIME_REPORTS, parts=parts,
                       seed=read_table(spark, base_dir, "crime_reports"))


def batch_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored crime rows and service-page records in one table, aligned by column name."""
    frames = [("stored", read_table(spark, base_dir, "crime_reports")), ("page", json_records_scan(spark, base_dir))]
    return union_by_name_strict(frames, CRIME_REPORTS)


def csv_round_trip(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write current crimes as a headed CSV folder and read them back under the schema."""
    path = next_version_path(spark, f"{_lake(spark, lake_dir, 'csv_round_trip')}/current_crimes_csv")
    write_csv(prepared.current_crimes(spark, base_dir), path)
    return read_csv(spark, path, CRIME_REPORTS)


def monthly_trend_report(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Monthly crime trend on a gap-free calendar with a centred three-month mean.

    The crimes are landed as CSV and read back under the fixed schema (a column
    mismatch fails), then counted per month, gap-filled and smoothed.
    """
    path = next_version_path(spark, f"{_lake(spark, lake_dir, 'monthly_trend')}/crimes_csv")
    write_csv(prepared.crimes(spark, base_dir), path)
    landed = read_csv(spark, path, CRIME_REPORTS)
    counts = monthly_counts(landed, "date")
    return centered_mean(counts, "incident_count", "date").orderBy("date")


def build_enriched(crime_batches: list[tuple[str, DataFrame]], arrest_batches: list[tuple[str, DataFrame]],
                   indicators: DataFrame) -> DataFrame:
    """Enriched cases from landed batches: union by name, version, filter, join, attach."""
    crimes = crime_quality_filter(latest_version(union_by_name_strict(crime_batches, CRIME_REPORTS).drop("source")))
    arrests = arrest_quality_filter(union_by_name_strict(arrest_batches, ARREST_RECORDS).drop("source"))
    crime_cols = ["case_number", "id"] + [c for c in CRIME_COLUMNS if c not in ("id", "case_number", "updated_on")]
    cases = crime_arrest_pairs(crimes.select(*crime_cols), arrests)
    return attach_indicators(cases, indicators)


def case_enrichment_build(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Build and store the cases and enriched tables; return the stored enriched table.

    Both are written as the next version (``enriched/version=N``, ``cases/version=N``).
    The stored copy cuts the lineage, so district reports reuse it instead of
    re-running the joins.
    """
    lake = _lake(spark, lake_dir, "case_enrichment")
    enriched = build_enriched([("crime_reports", read_table(spark, base_dir, "crime_reports"))],
                              [("arrest_records", read_table(spark, base_dir, "arrest_records"))],
                              prepared.indicators(spark, base_dir))
    return store_cases(spark, enriched, lake)


def store_cases(spark: SparkSession, enriched: DataFrame, lake: str) -> DataFrame:
    """Write enriched cases, and their columns without indicators, as the next version; return the stored rows."""
    enriched_path = next_version_path(spark, f"{lake}/enriched")
    version = enriched_path.rsplit("/", 1)[1]
    enriched.write.mode("errorifexists").parquet(enriched_path)
    written = spark.read.parquet(enriched_path)
    case_cols = ["case_number", "id", "date", "primary_type", "description", "location_description", "arrest",
                 "district", "community_area", "latitude", "longitude", "cb_no", "arrest_date", "race",
                 "charge_1_description", "charge_1_type", "charge_1_class"]
    written.select(*case_cols).write.mode("errorifexists").parquet(f"{lake}/cases/{version}")
    return written


def landed_batches_to_cases(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land every load window of crimes and arrests whole, unite the batches and build the enriched cases.

    Caps of the window table are ignored. A record that lies in several windows counts once;
    a record outside all windows of its dataset is in no case.
    """
    lake = _lake(spark, lake_dir, "landed_cases")
    windows = read_table(spark, base_dir, "ingest_windows")
    united = {}
    for dataset, rows in (("crimes", prepared.crimes(spark, base_dir)), ("arrests", prepared.arrests(spark, base_dir))):
        time_col, key, columns = ingest.DATASETS[dataset]
        batches = ingest.window_rows(rows.select(key, *columns), windows.filter(F.col("dataset") == dataset), time_col)
        landed, _ = ingest.land_and_verify(spark, batches.drop("max_records"), lake, dataset, time_col)
        united[dataset] = landed.select(key, *columns).dropDuplicates([key])
    crimes = united["crimes"].select("case_number", "id", *[c for c in CRIME_ANALYSED if c != "case_number"])
    enriched = attach_indicators(crime_arrest_pairs(crimes, united["arrests"]), prepared.indicators(spark, base_dir))
    return store_cases(spark, enriched, lake)


def crime_service_load(spark: SparkSession, base_dir: str, start: dt.datetime = ingest.CRIME_WINDOW[0],
                       end: dt.datetime = ingest.CRIME_WINDOW[1], lake_dir: str | None = None) -> DataFrame:
    """Load every whole scan of the crime service into the lake: filter, label and store it as one batch.

    Keeps complete crimes that ended in an arrest and happened from ``start`` to ``end``, repeats
    included. A scan that lacks a page stores nothing; its id goes to ``incomplete_scans`` in the
    lake, and other scans still load. Loading a scan again replaces its batch. Returns the stored
    records with their place in the scan and the label of its batch.
    """
    lake = _lake(spark, lake_dir, "crime_service")
    responses = read_table(spark, base_dir, "crime_pages")
    chosen, scans = pages.scan_pages(responses)
    (scans.filter(~F.col("complete")).select("fetch_id", F.current_timestamp().alias("reported_at"))
     .write.mode("append").parquet(f"{lake}/incomplete_scans"))
    whole = chosen.join(scans.filter("complete"), "fetch_id", "left_semi")
    first, last = (F.lit(at.isoformat(" ")).cast("timestamp_ntz") for at in (start, end))
    kept = crime_quality_filter(pages.page_records(responses, whole)).filter(F.col("date").between(first, last))
    place = ["fetch_id", "page_offset", "position"]
    landed, manifest = ingest.land_and_verify(spark, kept.select(*place, "id", *CRIME_ANALYSED), lake, "service_crimes",
                                              "date", "fetch_id", "Crimes")
    labels = manifest.select("fetch_id", F.col("label").alias("batch_label"))
    return landed.join(labels, "fetch_id").select(*place, "batch_label", "id", *CRIME_ANALYSED)


# Columns and page order of the datasets that the remote service offers as tables.
SERVICE_DATASETS = {"crimes": (CRIME_REPORTS, "id"), "arrests": (ARREST_RECORDS, "cb_no"), "indicators": (AREA_INDICATORS, "ca")}


def remote_service_scan(spark: SparkSession, base_dir: str, dataset: str = "crimes", **options) -> DataFrame:
    """Read crimes, arrests, indicators or area shapes (``areas``) from the live service.

    ``base_dir`` is the address of the dataset's JSON endpoint, for areas that of its GeoJSON
    document. ``options`` are those of ``read_service``, such as ``headers`` with the keys of an account.
    """
    if dataset == "areas":
        return read_service_features(spark, base_dir, AREA_SHAPES, **options)
    schema, order = SERVICE_DATASETS[dataset]
    return read_service(spark, base_dir, schema, order, **options)


def remote_window_load(spark: SparkSession, base_dir: str, dataset: str = "crimes", start: dt.datetime = ingest.CRIME_WINDOW[0],
                       end: dt.datetime = ingest.CRIME_WINDOW[1], lake_dir: str | None = None, **options) -> DataFrame:
    """Fetch one closed window of crimes or arrests from the live service and land it in the lake as one batch.

    ``base_dir`` is the address of the dataset's endpoint and ``options`` are those of
    ``read_service``. Only the window is asked for; the records are fetched once, tested like
    those of other loads and stored with a manifest. Returns the analysed columns as landed.
    """
    time_col, _, columns = ingest.DATASETS[dataset]
    window = f"{time_col} between '{start.isoformat(timespec='milliseconds')}' and '{end.isoformat(timespec='milliseconds')}'"
    fetched = stored(remote_service_scan(spark, base_dir, dataset, where=window, **options), "service_load")
    rows = crime_quality_filter(latest_version(fetched)) if dataset == "crimes" else arrest_quality_filter(fetched)
    return ingest.land_window(spark, rows, dataset, start, end, None, lake_dir).select(*columns)


def district_results(enriched: DataFrame) -> dict[str, DataFrame]:
    """The twelve published district, category and indicator results over enriched rows.

    One pass counts all groupings; its result, a row per group, is stored and each published
    result is a part of it. There are about as many case numbers as cases but few other groups,
    so these are also stored by themselves and read without the case numbers.
    """
    charge, number = F.col("charge_1_type"), F.count(F.lit(1))
    keys = ["district", "case_number", "primary_type", "location_description", "race"]

    def single(column: str) -> Column:
        return F.col(column).cast("float").cast("double")

    groups = stored(enriched.groupingSets([[key] for key in keys], *keys).agg(
        F.array_position(F.array(*(F.grouping(key).cast("int") for key in keys)), F.lit(0)).alias("_set"), number.alias("n"),
        F.count_if(charge == "F").alias("felony"), F.count_if(charge == "M").alias("misdemeanor"),
        F.count_if("arrest").alias("arrested"), F.count_if(~F.col("arrest")).alias("at_large"),
        F.avg(F.col("hardship_index").cast("double")).alias("avg_hardship_index"), F.max("hardship_index").alias("max_hardship_index"),
        F.avg(single("percent_aged_25_without_high_school_diploma")).alias("avg_percent_aged_25_without_high_school_diploma"),
        F.avg(single("per_capita_income_")).alias("avg_per_capita_income_")), "district_results")
    few = stored(groups.filter(F.col("_set") != keys.index("case_number") + 1), "district_results")

    def result(key: str, **columns: str) -> DataFrame:
        source = groups if key == "case_number" else few
        return source.filter(F.col("_set") == keys.index(key) + 1).select(key, *(F.col(c).alias(name) for name, c in columns.items()))

    def as_is(name: str) -> DataFrame:
        return result("district", **{name: name})

    return {
        "cases_by_district": sort_desc(result("district", felony_cases="felony", misdemeanor_cases="misdemeanor", total_cases="n"),
                                       "total_cases", "district"),
        "arrests_by_district": sort_desc(result("district", total_crimes="n", arrest_count="arrested", non_arrest_count="at_large"),
                                         "total_crimes", "district"),
        "top_case_numbers": top_k(result("case_number", crime_incident_counts="n"), "crime_incident_counts", 15, "case_number"),
        "felony_by_district": sort_desc(result("district", felony_count="felony").filter("felony_count > 0"), "felony_count", "district"),
        "misdemeanor_by_district": sort_desc(result("district", misdemeanor_count="misdemeanor").filter("misdemeanor_count > 0"),
                                             "misdemeanor_count", "district"),
        "avg_hardship_by_district": as_is("avg_hardship_index"),
        "top_hardship_districts": top_k(as_is("max_hardship_index"), "max_hardship_index", 10, "district"),
        "avg_no_diploma_by_district": as_is("avg_percent_aged_25_without_high_school_diploma"),
        "avg_income_by_district": as_is("avg_per_capita_income_"),
        "top_crime_types": top_k(result("primary_type", crime_count="n"), "crime_count", 15, "primary_type"),
        "top_crime_locations": top_k(result("location_description", crime_count="n"), "crime_count", 15, "location_description"),
        "cases_by_race": sort_desc(result("race", crime_count="n"), "crime_count", "race"),
    }


def district_results_publish(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Build the enriched table once, then write each published result to the results zone.

    The results of one run form one version (``results/version=N/{result}``), each
    a single headed CSV file. Returns one row per result: its name, row count and path.
    """
    lake = _lake(spark, lake_dir, "district_results")
    return publish_results(spark, district_results(case_enrichment_build(spark, base_dir, lake)), lake)


def publish_results(spark: SparkSession, results: dict[str, DataFrame], lake: str) -> DataFrame:
    """Write every result as the next version of the results; return names, row counts and paths."""
    results_dir = next_version_path(spark, f"{lake}/results")
    written = []
    for name, df in results.items():
        path = f"{results_dir}/{name}"
        write_csv(df, path, single_file=True)
        written.append((name, path))
    parts = [read_csv_strings(spark, path).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("result"), "n_rows", F.lit(path).alias("path")) for name, path in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_results_refresh(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The weekly run: merge fetched crimes, rebuild and publish what rests on them, and show what changed per district.

    Merges the records of the stored service pages into the lake's current crimes, then stores
    cases and enriched cases and publishes the district results, each as a new version. Figures
    before the run rest on the crimes as they were; felonies, misdemeanours and hardship describe
    the cases after it. A second run with the same pages changes no figure.
    """
    lake = _lake(spark, lake_dir, "weekly_results")
    before = read_parts(spark, f"{lake}/current_crimes", CRIME_REPORTS)
    before = crime_quality_filter(prepared.current_crimes(spark, base_dir) if before is None else before)
    after = crime_quality_filter(crime_record_upsert(spark, base_dir, lake))
    bookings = stored(prepared.arrests(spark, base_dir), "weekly_results")
    pairs = crime_arrest_pairs(after.select("case_number", "id", *[c for c in CRIME_ANALYSED if c != "case_number"]), bookings)
    enriched = store_cases(spark, attach_indicators(pairs, prepared.indicators(spark, base_dir)), lake)
    results = district_results(enriched)
    publish_results(spark, results, lake)

    count = F.count(F.lit(1))
    # Counted per case first, as pair_counts does, so that Spark sorts out the versions once for both figures.
    per_case = before.groupBy("case_number", "district").agg(count.alias("n"))
    figures = [
        per_case.groupBy("district").agg(F.sum("n").alias("incidents_before")), after.groupBy("district").agg(count.alias("incidents_after")),
        pair_counts(before, bookings, "case_number", ["district"], [], "cases_before"),
        results["cases_by_district"].withColumnRenamed("total_cases", "cases_after"), results["avg_hardship_by_district"]]
    counts = ["incidents_before", "incidents_after", "cases_before", "cases_after", "felony_cases", "misdemeanor_cases"]
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures).groupBy("district")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), F.max("avg_hardship_index").alias("avg_hardship_index")).orderBy("district"))


# Reference SQL (DuckDB).
CSV_ROUND_TRIP_SQL = prepared.CURRENT_CRIMES_SQL

MONTHLY_TREND_REPORT_SQL = prepared.PREPARED_SQL + """
, counts AS (SELECT date_trunc('month', date) AS m, count(*) AS n FROM crimes WHERE date IS NOT NULL GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM counts),
filled AS (SELECT g.m, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count FROM grid g LEFT JOIN counts c USING (m))
SELECT CAST(last_day(m) AS DATE) AS date, incident_count,
       CASE WHEN count(*) OVER w = 3 THEN avg(incident_count) OVER w END AS smoothed
FROM filled WINDOW w AS (ORDER BY m ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) ORDER BY 1
"""
