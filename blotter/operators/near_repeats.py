"""Events that follow another one of their kind close by and soon after.

Positions are points in space (metres from the centre of a sphere), so a distance along the
surface is a straight one, and no place on earth is special. Two steps find all repeats
without comparing every pair:

1. Two events in one small cube are always near enough. There, an event of a time slot is a
   repeat if another case came earlier in the slot, so one look at each cube leaves little
   more than the case that came first.
2. Only events that are left look around their cube. Of every exact position and slot they
   meet no more than the two cases that came first and the two that came last: if any other
   case precedes an event, one of these does.

The events are shuffled once for both the first step and the choice of those few, and stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import wall_micros
from blotter.sources.tables import stored

EARTH_RADIUS = 6_371_008.8
DAY = 86_400_000_000
SPACE = ("_x", "_y", "_z")
# Larger cubes and periods need fewer copies of an event, but more comparisons.
CUBE_REACHES = 8
PERIOD_SLOTS = 4


def space_position(latitude: str, longitude: str) -> list[Column]:
    """A position in degrees as three coordinates in metres."""
    lat, lon = F.radians(F.col(latitude)), F.radians(F.col(longitude))
    return [EARTH_RADIUS * F.cos(lat) * F.cos(lon), EARTH_RADIUS * F.cos(lat) * F.sin(lon), EARTH_RADIUS * F.sin(lat)]


def cubes(side: float) -> list[Column]:
    return [F.floor(F.col(axis) / side).alias(f"{axis}_cube") for axis in SPACE]


def with_outermost(events: DataFrame, keys: list[str], case: str, names: tuple[str, str], pick: Callable[[Column], Column]) -> DataFrame:
    """Add the first (``pick`` is min) or last (max) event with these keys, and the first or last one of any other case."""
    group, event = Window.partitionBy(*keys), F.struct("_at", F.col(case).alias("case"))
    found = events.withColumn(names[0], pick(event).over(group))
    return found.withColumn(names[1], pick(F.when(F.col(case) != F.col(names[0])["case"], event)).over(group))


def near_repeats(events: DataFrame, kind: str, case: str, time: str, latitude: str = "latitude", longitude: str = "longitude",
                 metres: float = 200, days: int = 14) -> DataFrame:
    """The rows of ``events`` that follow another of the same kind but a different case.

    The other one happened before, at most ``days`` times 24 hours earlier, and at most ``metres``
    away along the surface of the earth. Positions must be finite, and no column used NULL.
    """
    reach = 2 * EARTH_RADIUS * math.sin(metres / 2 / EARTH_RADIUS)
    columns, slot = events.columns, days * DAY

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("*", *(c.alias(axis) for axis, c in zip(SPACE, space_position(latitude, longitude))), wall_micros(time).alias("_at"))

    # The diagonal of a small cube is just shorter than the reach.
    inner = placed(events).select(*columns, "_at", F.floor(F.col("_at") / slot).alias("_slot"), *cubes(reach / math.sqrt(3) * (1 - 1e-9)))
    cell = [kind, *(f"{axis}_cube" for axis in SPACE), "_slot"]
    # Rows dealt out by cell are together by position too, so the second grouping needs no shuffle.
    seen = with_outermost(inner, cell, case, ("_first", "_second"), F.min)
    earliest = F.when(F.col("_first")["case"] != F.col(case), F.col("_first")["_at"]).otherwise(F.col("_second")["_at"])
    ends = seen.select(*inner.columns, F.coalesce(earliest < F.col("_at"), F.lit(False)).alias("_found"))
    for names, pick in ((("_first", "_second"), F.min), (("_last", "_last_but_one"), F.max)):
        ends = with_outermost(ends, [*cell, latitude, longitude], case, names, pick)
    event = F.struct("_at", F.col(case).alias("case"))
    outer = reduce(or_, (event.eqNullSafe(F.col(end)) for end in ("_first", "_second", "_last", "_last_but_one")))
    marked = stored(ends.select(*columns, "_found", outer.alias("_outer")), "near_repeats")

    # A position counts in every large cube that it can be reached from, and a time in every period.
    side, period = CUBE_REACHES * reach, PERIOD_SLOTS * slot
    around = placed(marked.filter("_outer")).select(
        F.col(kind).alias("_kind"), F.col(case).alias("_other"), F.col("_at").alias("_before"), *(F.col(axis).alias(f"{axis}_other") for axis in SPACE))
    around = around.withColumn("_period_other", F.explode(F.sequence(F.floor(F.col("_before") / period), F.floor((F.col("_before") + slot) / period))))
    for axis in SPACE:
        low, high = (F.floor((F.col(f"{axis}_other") + by) / side) for by in (-reach, reach))
        around = around.withColumn(f"{axis}_cube_other", F.explode(F.sequence(low, high)))
    rest = placed(marked.filter("not _found")).select("*", F.floor(F.col("_at") / period).alias("_period"), *cubes(side))
    distance = sum(((F.col(axis) - F.col(f"{axis}_other")) ** 2 for axis in SPACE), F.lit(0.0))
    same = [F.col(kind) == F.col("_kind"), *(F.col(key) == F.col(f"{key}_other") for key in ("_period", *(f"{axis}_cube" for axis in SPACE)))]
    soon = (F.col("_before") < F.col("_at")) & (F.col("_before") >= F.col("_at") - slot) & (F.col("_other") != F.col(case))
    # The copies are far larger than the stored table by which Spark would judge them fit for a broadcast.
    return marked.filter("_found").select(*columns).unionByName(
        rest.join(around.hint("merge"), [*same, soon, distance <= reach * reach], "left_semi").select(*columns))
