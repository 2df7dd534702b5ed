"""Counts over the latest version of each record, maintained as deliveries arrive.

Deliveries come in any order: copies, later versions and old records delivered
years late. A stateful operator keeps, per record id, the version that currently
counts (its time, whether it passes the quality test and its group). When a newer
version arrives it emits a retraction of the old contribution and an addition of
the new one; a streaming aggregation sums these deltas per group. Ids are
grouped into hash buckets for the stateful step, so Python is called once per
bucket and micro-batch, not once per record. No late row is
dropped and no group is frozen, so there is no watermark.

State is one entry per bucket holding its ids' counted versions; use the RocksDB
state store provider for large histories (see ``blotter.session.RECOMMENDED_CONF``)
and choose the bucket count by the number of ids before the first run; it then stays.
Without buckets (``buckets=None``) every id has an entry of its own. A change then costs
the same however many ids there are, but the first load of a long history, with a call for
each id, takes several times as long.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.operators.quality import crime_rules, passes
from blotter.plans.incident_reports import INCIDENTS_BY_DISTRICT_SQL, INCIDENTS_BY_YEAR_MONTH_SQL
from blotter.session import run_dir
from blotter.sources.versioned import path_exists
from blotter.streaming.sources import run_available, stream_table


# Record ids are spread over this many state groups. Each group's state holds the
# counted version of every id in it as parallel arrays, so one Python call handles
# all deliveries of many ids at once. Size it so a group holds at most a few
# thousand ids (about ids / 2000).
DEFAULT_STATE_BUCKETS = 1024

_EPOCH = dt.datetime(1970, 1, 1)


def _delta_function(groups: list[str]):
    """Per id bucket: merge the newest delivered versions into the counted ones.

    Emits, per group value, the sum of retractions (-1 for a counted version that
    passed and is superseded) and additions (+1 for a new version that passes).
    """
    out_cols = [*groups, "delta"]

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        incoming = pd.concat(list(batches), ignore_index=True)
        newest = incoming.sort_values("_version", ascending=False, kind="stable").drop_duplicates("_id")
        if state.exists:
            ids, versions, oks, *values = state.get
            counted = pd.DataFrame({"_id": ids, "_version": versions, "_ok": oks,
                                    **{g: pd.array(v, dtype="Int64") for g, v in zip(groups, values)}})
        else:
            counted = pd.DataFrame({"_id": pd.Series([], dtype="int64"), "_version": pd.Series([], dtype="int64"),
                                    "_ok": pd.Series([], dtype="bool"),
                                    **{g: pd.array([], dtype="Int64") for g in groups}})
        merged = newest.merge(counted, on="_id", how="left", suffixes=("", "_old"))
        changed = merged[merged["_version_old"].isna() | (merged["_version"] > merged["_version_old"])]
        old = changed[changed["_ok_old"].astype("boolean").fillna(False).astype(bool)]
        new = changed[changed["_ok"].astype(bool)]
        parts = [pd.DataFrame({**{g: frame[col(g)].astype("Int64") for g in groups}, "delta": sign})
                 for frame, col, sign in ((old, lambda g: f"{g}_old", -1), (new, lambda g: g, 1)) if len(frame)]
        deltas = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
        if not changed.empty:
            keep = counted[~counted["_id"].isin(changed["_id"])]
            fresh = changed[["_id", "_version", "_ok", *groups]]
            current = pd.concat([keep, fresh], ignore_index=True) if len(keep) else fresh
            state.update((current["_id"].astype("int64").tolist(), current["_version"].astype("int64").tolist(),
                          current["_ok"].astype(bool).tolist(),
                          *[[None if pd.isna(v) else int(v) for v in current[g]] for g in groups]))
        if deltas.empty:
            yield pd.DataFrame({**{g: pd.array([], dtype="Int64") for g in groups},
                                "delta": pd.Series([], dtype="int64")})
            return
        summed = deltas.groupby(groups, dropna=False, as_index=False)["delta"].sum()
        summed = summed[summed["delta"] != 0]
        yield summed[out_cols].astype({"delta": "int64", **{g: "Int64" for g in groups}})

    return update


class CountedVersion(StatefulProcessor):
    """Per record id: the version that counts now, replaced when a newer one arrives."""

    def __init__(self, groups: list[str]) -> None:
        self.groups = groups

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counted = handle.getValueState("counted", ", ".join(["version long", "ok boolean", *(f"{g} int" for g in self.groups)]))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        newest = max(rows, key=lambda row: row["_version"])
        version, ok, *values = self.counted.get() if self.counted.exists() else (None, False)
        if version is not None and version >= newest["_version"]:
            return
        if ok:
            yield Row(**dict(zip(self.groups, values)), delta=-1)
        values = [newest[g] for g in self.groups]
        if newest["_ok"]:
            yield Row(**dict(zip(self.groups, values)), delta=1)
        self.counted.update((newest["_version"], newest["_ok"], *values))

    def close(self) -> None:
        pass


def latest_version_deltas(stream: DataFrame, key: str, version: str, ok: Column, groups: dict[str, Column],
                          buckets: int | None = DEFAULT_STATE_BUCKETS) -> DataFrame:
    """Stream of (group values, delta) changes of the latest-version contributions.

    ``groups`` are integer grouping expressions evaluated on each version. The
    version time is turned into microseconds on the JVM side, and rows are
    grouped by a hash bucket of the key, or by the key itself, for the stateful step.
    """
    names = list(groups)
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(version))
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)) if buckets else F.lit(0)
    prepared = stream.select(bucket.alias("_bucket"), F.col(key).alias("_id"),
                             micros.alias("_version"), F.coalesce(ok, F.lit(False)).alias("_ok"),
                             *[c.cast("int").alias(n) for n, c in groups.items()])
    out_schema = ", ".join([f"{n} int" for n in names] + ["delta long"])
    if buckets is None:
        return prepared.groupBy("_id").transformWithState(CountedVersion(names), out_schema, "append", "None")
    state_schema = ", ".join(["ids array<bigint>", "versions array<bigint>", "oks array<boolean>"]
                             + [f"{n} array<int>" for n in names])
    return prepared.groupBy("_bucket").applyInPandasWithState(
        _delta_function(names), out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def keep_bucket_count(spark: SparkSession, path: str, buckets: int | None) -> None:
    """Store the bucket count of a stream's first run (0 for an entry per id); a later run with another
    one would look for its ids in the wrong places and count them again, so it fails."""
    buckets = buckets or 0
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.mode("append").parquet(path)
    stored = spark.read.schema("buckets int").parquet(path).agg(F.min("buckets")).first()[0]
    if stored != buckets:
        raise ValueError(f"this stream keeps its state in {stored} buckets, not {buckets}")


def maintain_counts(spark: SparkSession, deltas: DataFrame, groups: list[str], lake: str, name: str,
                    out: str, buckets: int | None, state_partitions: int | None = None) -> DataFrame:
    """Sum deltas per group as a streaming aggregation and keep every update.

    Each micro-batch appends its updated groups under its batch id, tagged with an
    attempt id; nothing is overwritten. A batch replayed after a failure appends
    the same values again, so readers take any one attempt of a group's latest
    batch. Groups whose count fell to zero are not shown.
    """
    counts = deltas.groupBy(*groups).agg(F.sum("delta").alias(out))
    path = f"{lake}/{name}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(uuid.uuid4().hex))
         .write.mode("append").partitionBy("batch_id").parquet(path))

    keep_bucket_count(spark, f"{lake}/_settings/{name}", buckets)
    run_available(counts.writeStream.outputMode("update").foreachBatch(write_batch),
                  f"{lake}/_checkpoints/{name}", spark, state_partitions)
    return current_counts(spark, path, groups, out)


def current_counts(spark: SparkSession, path: str, groups: list[str], out: str) -> DataFrame:
    """Latest value per group from the update log of ``maintain_counts``."""
    schema = ", ".join([*(f"{g} int" for g in groups), f"{out} bigint", "attempt string", "batch_id bigint"])
    log = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    latest = Window.partitionBy(*groups).orderBy(F.col("batch_id").desc(), F.col("attempt").desc())
    return (log.withColumn("_r", F.row_number().over(latest)).filter("_r = 1")
            .filter(F.col(out) > 0).select(*groups, F.col(out).cast("bigint").alias(out)))


def streaming_district_counts(spark: SparkSession, base_dir: str, lake_dir: str | None = None,
                              buckets: int | None = DEFAULT_STATE_BUCKETS,
                              max_files_per_trigger: int | None = None,
                              state_partitions: int | None = None) -> DataFrame:
    """Crimes per district over the latest version of each record, maintained incrementally."""
    lake = (lake_dir or run_dir(spark, "district_counts")).rstrip("/")
    stream = stream_table(spark, base_dir, "crime_reports", max_files_per_trigger)
    deltas = latest_version_deltas(stream, "id", "updated_on", passes(crime_rules()), {"district": F.col("district")},
                                   buckets)
    counts = maintain_counts(spark, deltas, ["district"], lake, "district_counts", "count", buckets,
                             state_partitions)
    return counts.orderBy(F.col("count").desc(), F.col("district").asc())


def streaming_monthly_counts(spark: SparkSession, base_dir: str, lake_dir: str | None = None,
                             buckets: int | None = DEFAULT_STATE_BUCKETS,
                             max_files_per_trigger: int | None = None,
                             state_partitions: int | None = None) -> DataFrame:
    """Crimes per occurrence month over the latest version of each record; late crimes
    count in their own month."""
    lake = (lake_dir or run_dir(spark, "monthly_counts")).rstrip("/")
    stream = stream_table(spark, base_dir, "crime_reports", max_files_per_trigger)
    ok = passes(crime_rules()) & F.col("date").isNotNull()
    deltas = latest_version_deltas(stream, "id", "updated_on", ok,
                                   {"year": F.year("date"), "month": F.month("date")}, buckets)
    counts = maintain_counts(spark, deltas, ["year", "month"], lake, "monthly_counts", "incident_count",
                             buckets, state_partitions)
    return (counts.withColumn("date", F.make_date("year", "month", F.lit(1))).orderBy("date"))


# Reference SQL (DuckDB): the maintained counts equal the batch reports.
STREAMING_DISTRICT_COUNTS_SQL = INCIDENTS_BY_DISTRICT_SQL
STREAMING_MONTHLY_COUNTS_SQL = INCIDENTS_BY_YEAR_MONTH_SQL
