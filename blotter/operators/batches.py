"""Load batches: strict unions, per-window caps, landing and manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def union_by_name_strict(frames: list[tuple[str, DataFrame]], schema: StructType,
                         source_col: str = "source") -> DataFrame:
    """UNION ALL of batches aligned by column name, tagged with their source.

    Every batch must carry every schema column with the schema's type; extra
    columns are dropped. A missing column, a type mismatch or an empty list raises.
    """
    if not frames:
        raise ValueError("no batches to union")
    out = None
    for name, df in frames:
        types = {f.name: f.dataType for f in df.schema.fields}
        for field in schema.fields:
            if field.name not in types:
                raise ValueError(f"batch {name!r} lacks column {field.name!r}")
            if types[field.name] != field.dataType:
                raise ValueError(f"batch {name!r} has {field.name!r} as {types[field.name].simpleString()}, "
                                 f"expected {field.dataType.simpleString()}")
        part = df.select(F.lit(name).alias(source_col), *schema.fieldNames())
        out = part if out is None else out.unionByName(part)
    return out


def cap_per_group(df: DataFrame, group: str, cap: Column | str, tiebreak: list[str],
                  buckets: int = 4096) -> DataFrame:
    """Keep at most ``cap`` rows per group; groups without a cap keep every row.

    The kept rows are the first ones in a pseudo-random but deterministic order
    (hash bucket, then the tiebreak columns), so a retried task picks the same rows.
    No group is ever collected into one task: rows are counted per (group, bucket),
    a running total over those small counts finds the bucket where each cap falls,
    whole buckets below it are kept by a join, and only the rows of that one
    boundary bucket are ranked.
    """
    cap_col = F.col(cap) if isinstance(cap, str) else cap
    tagged = df.withColumn("_cap", cap_col).withColumn(
        "_bucket", F.pmod(F.xxhash64(*tiebreak), F.lit(buckets)).cast("int"))
    uncapped = tagged.filter(F.col("_cap").isNull())
    capped = tagged.filter(F.col("_cap").isNotNull())

    sizes = capped.groupBy(group, "_cap", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (sizes.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
            .withColumn("_take", F.least(F.col("_n"), F.greatest(F.col("_cap") - F.col("_before"), F.lit(0))))
            .filter(F.col("_take") > 0)
            .select(group, "_bucket", "_n", "_take"))
    joined = capped.join(plan, [group, "_bucket"], "inner")
    whole = joined.filter(F.col("_take") == F.col("_n"))
    partial = joined.filter(F.col("_take") < F.col("_n"))
    rank = Window.partitionBy(group, "_bucket").orderBy(*tiebreak)
    partial = partial.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= F.col("_take"))
    cols = df.columns
    return uncapped.select(*cols).unionByName(whole.select(*cols)).unionByName(partial.select(*cols))


def land_batches(df: DataFrame, path: str, key: str, load_id: str) -> None:
    """Append rows under ``path`` partitioned by batch key and load id.

    Nothing stored is removed: a reload of a batch is a newer load of the same key,
    and ``current_batches`` reads only the newest verified load of each key. A load with
    no rows for a key (an empty window) adds nothing, so that key keeps its batch.
    """
    (df.withColumn("load_id", F.lit(load_id)).write.mode("append")
     .partitionBy(key, "load_id").parquet(path))


def current_batches(spark, path: str, manifest: DataFrame, schema: StructType, key: str) -> DataFrame:
    """The newest verified load of every batch key under ``path`` (rows without ``load_id``).

    ``schema`` holds the data columns and the key. ``manifest`` has one row (key, load_id)
    per batch whose stored rows were counted; loads without one, which failed or still
    run, are not read.
    """
    full = StructType(list(schema.fields) + [StructField("load_id", StringType(), True)])
    newest = manifest.groupBy(key).agg(F.max("load_id").alias("load_id"))
    return spark.read.schema(full).parquet(path).join(newest, [key, "load_id"], "left_semi").select(*schema.fieldNames())


def batch_manifest(batches: DataFrame, key: str, time_col: str, source: str) -> DataFrame:
    """Per batch: earliest and latest time, row count and file label.

    The label is '{source}_{min}_to_{max}_{n}_rows.csv' with dates as yyyy-MM-dd.
    """
    agg = batches.groupBy(key).agg(F.min(time_col).alias("min_date"), F.max(time_col).alias("max_date"),
                                   F.count(F.lit(1)).alias("n_rows"))
    label = F.format_string("%s_%s_to_%s_%d_rows.csv", F.lit(source), F.date_format("min_date", "yyyy-MM-dd"),
                            F.date_format("max_date", "yyyy-MM-dd"), F.col("n_rows"))
    return agg.select(key, "min_date", "max_date", F.col("n_rows").cast("bigint"), label.alias("label"))


def snapshot_label(label: str, loaded_at: Column, n_rows: Column) -> Column:
    """'{label}-{yyyy-MM-dd-HH:mm}_{n}_rows.csv' for an undated snapshot."""
    return F.format_string("%s-%s_%d_rows.csv", F.lit(label), F.date_format(loaded_at, "yyyy-MM-dd-HH:mm"), n_rows)
