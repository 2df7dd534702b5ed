"""The paged-service data source against a made-up in-memory service."""

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import EqualTo, GreaterThan, In, IsNotNull, StringContains

from blotter.plans import ingest, lake
from blotter.sources.geojson import parse_area_shapes
from blotter.sources.paged_service import PagedServiceReader, read_service, where_clause
from blotter.schemas import CRIME_REPORTS

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MadeUpService:
    """A made-up service for the test: 2,500 numbered records in pages, optionally one page that always fails."""

    def __init__(self, n=2500, broken_offset=None):
        self.records = [{"id": str(i), "case_number": f"T{i:05d}", "arrest": i % 2 == 0, "district": f"{i % 25:03d}",
                         "date": "2024-03-10T02:30:00.000", "latitude": "41.5"} for i in range(n)]
        self.broken_offset = broken_offset

    def __call__(self, request):
        if request.get("count"):
            return [{"count": str(len(self.records))}]
        if request["offset"] == self.broken_offset:
            raise TimeoutError("made-up timeout")
        return self.records[request["offset"]: request["offset"] + request["limit"]]


@pytest.mark.parametrize("cap,expected", [(None, 2500), (1500, 1500)])
def test_reads_every_page_in_parallel(spark, cap, expected):
    df = read_service(spark, "memory://crimes", CRIME_REPORTS, order="id", fetcher=MadeUpService(),
                      max_records=cap, pages_per_task=1)
    rows = df.collect()
    assert len(rows) == expected and len({r["id"] for r in rows}) == expected
    assert df.rdd.getNumPartitions() == -(-expected // 1000)
    first = min(rows, key=lambda r: r["id"])
    assert (first["district"], first["arrest"], first["description"]) == (0, True, None)
    assert str(first["date"]) == "2024-03-10 02:30:00"


def test_a_page_that_never_succeeds_fails_the_job(spark):
    df = read_service(spark, "memory://crimes", CRIME_REPORTS, order="id", fetcher=MadeUpService(broken_offset=1000),
                      retries=2)
    with pytest.raises(Exception, match="failed 3 times"):
        df.collect()


def test_short_pages_are_continued(spark):
    """A service that never answers with more than 500 records, whatever it is asked for."""
    class ShortPages(MadeUpService):
        def __call__(self, request):
            return super().__call__(request)[:500]

    df = read_service(spark, "memory://crimes", CRIME_REPORTS, order="id", fetcher=ShortPages(3000), pages_per_task=2)
    assert sorted(r["id"] for r in df.collect()) == list(range(3000))


@pytest.mark.parametrize("cap", [None, 3000, 5000])
def test_an_empty_page_before_the_counted_end_fails_the_job(spark, cap):
    class EmptyFirstPage(MadeUpService):
        def __call__(self, request):
            return super().__call__(request) if request.get("count") or request["offset"] else []

    df = read_service(spark, "memory://crimes", CRIME_REPORTS, order="id", fetcher=EmptyFirstPage(3000), max_records=cap)
    with pytest.raises(Exception, match="page at offset 0 is empty"):
        df.collect()


def test_a_cap_above_the_count_reads_everything(spark):
    df = read_service(spark, "memory://crimes", CRIME_REPORTS, order="id", fetcher=MadeUpService(), max_records=9000)
    assert df.count() == 2500
    assert read_service(spark, "memory://crimes", CRIME_REPORTS, order="id", fetcher=MadeUpService(0)).count() == 0


def test_area_shapes_come_as_one_document(spark):
    square = [[[0, 0], [0, 1], [1, 1], [0, 0]]]
    features = [{"type": "Feature", "properties": {"tract": "7"}, "geometry": {"type": "Polygon", "coordinates": square}},
                {"type": "Feature", "properties": None, "geometry": None}]

    def fetch(request):
        assert request["document"] and request["headers"] == {"key": "made up"} and request["where"] == "(tract = '7')"
        return {"type": "FeatureCollection", "features": features}

    options = {"fetcher": fetch, "headers": {"key": "made up"}, "where": "tract = '7'"}
    rows = parse_area_shapes(lake.remote_service_scan(spark, "memory://areas", "areas", **options)).orderBy("feature_id").collect()
    assert [(r.feature_id, r.properties, r.polygons) for r in rows] == [(0, {"tract": "7"}, [square]), (1, {}, None)]
    with pytest.raises(Exception, match="feature collection"):
        lake.remote_service_scan(spark, "memory://areas", "areas", fetcher=lambda request: []).collect()


def test_a_window_of_the_service_lands_as_one_batch(spark, tmp_path):
    service = MadeUpService(30)
    for record in service.records:
        record |= {"primary_type": "THEFT", "community_area": "1", "longitude": "-87.5"}
    service.records[3] |= {"date": "2023-01-01T00:00:00.000"}
    for _ in range(2):
        landed = lake.remote_window_load(spark, "memory://crimes", lake_dir=str(tmp_path), fetcher=service)
        assert sorted(r["case_number"] for r in landed.collect()) == [f"T{i:05d}" for i in range(0, 30, 2)]
    assert ingest.landed_batches(spark, str(tmp_path), "crimes").count() == 15


def test_order_is_required():
    with pytest.raises(ValueError):
        PagedServiceReader(CRIME_REPORTS, {"url": "x"}, MadeUpService())


def test_filters_become_where_text():
    assert where_clause(EqualTo(("district",), 11)) == "district = 11"
    assert where_clause(GreaterThan(("primary_type",), "O'HARE")) == "primary_type > 'O''HARE'"
    assert where_clause(In(("district",), (1, 2))) == "district IN (1, 2)"
    assert where_clause(IsNotNull(("latitude",))) == "latitude IS NOT NULL"
    assert where_clause(StringContains(("description",), "x")) is None
