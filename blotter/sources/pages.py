"""Raw responses of the paged crime service, turned into typed crime records.

Each stored response row holds one page: a JSON array of up to ``page_size``
records. Parsing is a native ``from_json`` plus ``posexplode`` on the executors,
so pages are processed in parallel wherever their rows live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from blotter.functions.parsing import parse_wall_clock, text_to_bigint, text_to_double, text_to_int
from blotter.schemas import CRIME_COLUMNS

# Every record value is read as its JSON text (a JSON boolean or number becomes
# its literal text) and converted afterwards, so one odd value nulls one field,
# never the whole record. Only the arrest flag must be a JSON boolean.
RECORD_TEXT = ArrayType(StructType([StructField(c, BooleanType() if c == "arrest" else StringType(), True)
                                    for c in CRIME_COLUMNS]))

_CONVERT = {
    "id": text_to_bigint,
    "case_number": lambda c: c,
    "date": parse_wall_clock,
    "primary_type": lambda c: c,
    "description": lambda c: c,
    "location_description": lambda c: c,
    "arrest": lambda c: c,
    "district": text_to_int,
    "community_area": text_to_int,
    "latitude": text_to_double,
    "longitude": text_to_double,
    "updated_on": parse_wall_clock,
}


def typed_record_columns(record: str = "record") -> list:
    """The twelve crime columns converted from a parsed record struct."""
    return [_CONVERT[c](F.col(f"{record}.{c}")).alias(c) for c in CRIME_COLUMNS]


def parse_body(body: str = "body") -> F.Column:
    return F.from_json(F.col(body), RECORD_TEXT)


def json_records_scan(pages: DataFrame) -> DataFrame:
    """One typed crime row per JSON object of every successful page.

    Output: ``page_id, position`` (0-based index in the page) and the crime
    columns. Missing keys and values that do not convert give NULL; unknown keys
    are ignored; a page served twice yields its records twice.
    """
    ok = pages.filter(F.col("status") == 200).select("page_id", parse_body().alias("records"))
    exploded = ok.select("page_id", F.posexplode("records").alias("position", "record"))
    return exploded.select("page_id", F.col("position").cast("int"), *typed_record_columns())


def scan_pages(pages: DataFrame, page_size: int = 1000) -> tuple[DataFrame, DataFrame]:
    """What every scan (``fetch_id``) was served: its pages, and whether it is whole.

    An offset's page is the successful response with the smallest ``page_id`` whose body is
    a JSON array; anything else is a failed request. A scan ends at its first empty page and
    is whole when every earlier offset, at steps of ``page_size``, has a page.
    Returns (fetch_id, page_offset, page_id, n_records) of the pages before the end, and
    (fetch_id, complete) of every scan. Bodies are only measured here, not parsed.
    """
    answers = (pages.filter(F.col("status") == 200).withColumn("n_records", F.json_array_length("body"))
               .filter(F.col("n_records").isNotNull()).groupBy("fetch_id", "page_offset")
               .agg(F.min(F.struct("page_id", "n_records")).alias("_page")).select("fetch_id", "page_offset", "_page.*"))
    ends = answers.filter("n_records = 0").groupBy("fetch_id").agg(F.min("page_offset").alias("_end"))
    before = answers.join(ends, "fetch_id").filter(F.col("page_offset") < F.col("_end"))
    counts = before.groupBy("fetch_id").agg(F.count_if(F.col("page_offset") % page_size == 0).alias("_served"),
                                            F.count_if(F.col("page_offset") % page_size != 0).alias("_misplaced"))
    whole = ((F.col("_end") == F.coalesce("_served", F.lit(0)) * page_size) & (F.coalesce("_misplaced", F.lit(0)) == 0))
    scans = (pages.select("fetch_id").distinct().join(ends, "fetch_id", "left").join(counts, "fetch_id", "left")
             .select("fetch_id", F.coalesce(whole, F.lit(False)).alias("complete")))
    return before.drop("_end"), scans


def page_records(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """The typed records of the chosen pages (fetch_id, page_offset, page_id), with their position."""
    served = (pages.select("page_id", "body").join(chosen.select("fetch_id", "page_offset", "page_id"), "page_id")
              .select("fetch_id", "page_offset", F.posexplode(parse_body()).alias("position", "record")))
    return served.select("fetch_id", "page_offset", F.col("position").cast("int"), *typed_record_columns())


def fetch_records(pages: DataFrame, max_records: int | None = None, page_size: int = 1000,
                  block_pages: int = 1024) -> DataFrame:
    """The records of every scan in the order in which the service serves them.

    A scan that isn't whole (see ``scan_pages``) fails the job. ``max_records`` keeps the
    first records per fetch in (offset, position) order; ``block_pages`` sizes the blocks of
    the two-level prefix sum that numbers them.
    """
    chosen, scans = scan_pages(pages, page_size)
    # A branch that yields no rows but fails the job for an incomplete fetch. The
    # check sits in a filter predicate, which column pruning cannot drop, and the
    # branch is part of the output union, so it runs whatever the caller selects.
    failing = F.when(F.col("complete"), F.lit(False)).otherwise(
        F.raise_error(F.format_string("fetch %d has a missing page or no empty page", F.col("fetch_id"))))
    guard = scans.filter(failing.cast("boolean"))

    out = page_records(pages, chosen)
    out = out.unionByName(guard.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in out.schema.fields]))
    if max_records is None:
        return out
    # Record ordinal = records on earlier pages of the fetch + position. The prefix
    # sums run in two levels so no fetch is gathered into one task: page sizes are
    # summed per block of pages, a running total over the blocks of a fetch gives
    # each block's start, and a running total inside each block (a bounded number
    # of page rows, no record bodies) gives each page's start.
    sizes = chosen.select("fetch_id", "page_offset", F.col("n_records").alias("_n"),
                          F.floor(F.col("page_offset") / F.lit(page_size * block_pages)).alias("_block"))
    block_sizes = sizes.groupBy("fetch_id", "_block").agg(F.sum("_n").alias("_block_n"))
    before_block = Window.partitionBy("fetch_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_starts = block_sizes.withColumn("_block_start", F.coalesce(F.sum("_block_n").over(before_block), F.lit(0)))
    before_page = Window.partitionBy("fetch_id", "_block").orderBy("page_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("_in_block", F.coalesce(F.sum("_n").over(before_page), F.lit(0)))
              .join(block_starts, ["fetch_id", "_block"], "inner")
              .select("fetch_id", "page_offset", (F.col("_block_start") + F.col("_in_block")).alias("_start")))
    return (out.join(starts, ["fetch_id", "page_offset"], "inner")
            .filter(F.col("_start") + F.col("position") < F.lit(max_records))
            .drop("_start"))
