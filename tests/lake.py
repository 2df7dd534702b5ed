"""Build small lake folders from hand-written rows for edge-case tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from blotter.schemas import RAW_TABLES

T = dt.datetime


def crime(id, case="C1", date=T(2024, 5, 1, 12, 0), primary_type="THEFT", description="D", location="STREET",
          arrest=True, district=1, community_area=1, latitude=41.8, longitude=-87.7, updated_on=None):
    return (id, case, date, primary_type, description, location, arrest, district, community_area, latitude,
            longitude, updated_on or T(2024, 6, 1))


def arrest(cb_no, case="C1", arrest_date="2024-05-02T10:00:00.000", race="GROUP A", description="CHARGE",
           charge_type="M", charge_class="A"):
    return (cb_no, case, arrest_date, race, description, charge_type, charge_class)


def indicator(ca, hardship="50", name="Area", income=20000, diploma=20.0, poverty=10.0):
    return (ca, name, 5.0, poverty, 10.0, diploma, 30.0, income, hardship)


def make_lake(spark, **tables) -> str:
    """Write each table (a list of row tuples in raw-schema order) as ``{name}.parquet``."""
    base = tempfile.mkdtemp(prefix="blotter-lake-")
    defaults = {"crime_reports": [], "arrest_records": [], "area_indicators": [], "area_shapes": [],
                "police_districts": [], "ingest_windows": [], "crime_pages": []}
    defaults.update(tables)
    for name, rows in defaults.items():
        spark.createDataFrame(rows, RAW_TABLES[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base
