"""The paged open-data service as a partitioned Spark data source.

The service answers ``$limit``/``$offset`` page requests with a JSON array of
records (text values keyed by column name), ``$select`` for columns, ``$where``
for filters and ``$order`` for a stable order; an empty array ends the data.
This source counts the records with one request, plans ranges of them on the driver
and reads the ranges in parallel tasks. Each page is retried a bounded number of times;
a page that never succeeds, or a range with fewer records than counted, fails the task,
and so the job, instead of returning partial data. A service may answer with shorter pages
than asked for. Area shapes come as one GeoJSON document, read by one task. With
``spark.sql.python.filterPushdown.enabled`` set, comparisons on text, boolean and time columns are sent
to the service as ``$where`` text and not re-evaluated by Spark.

The fetcher is pluggable: any picklable callable taking a request dict
(``url, limit, offset, order, select, where, count, timeout, headers``) and returning
the decoded JSON array, or for a request with ``document`` the decoded document. The
default speaks HTTP.

The module imports only the standard library and PySpark, so its classes can be
shipped to Python workers by value.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, IsNotNull, IsNull, LessThan, LessThanOrEqual)
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructType,
                               TimestampNTZType)

Fetcher = Callable[[dict], list]


def http_fetch(request: dict) -> list | dict:
    """GET one page (or a count) from a JSON endpoint paged with $limit and $offset, or a whole document."""
    params = {} if request.get("document") else {"$limit": request["limit"], "$offset": request["offset"]}
    if request.get("count"):
        params = {"$select": "count(*) AS count"}
    else:
        if request.get("order"):
            params["$order"] = request["order"]
        if request.get("select"):
            params["$select"] = ",".join(request["select"])
    if request.get("where"):
        params["$where"] = request["where"]
    url = f"{request['url']}?{urllib.parse.urlencode(params)}"
    call = urllib.request.Request(url, headers=request.get("headers") or {})
    with urllib.request.urlopen(call, timeout=request.get("timeout", 10)) as response:
        return json.loads(response.read().decode("utf-8"))


def _literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return "'" + value.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "'"
    return "'" + str(value).replace("'", "''") + "'"


def where_clause(f) -> str | None:
    """SoQL text of a pushed filter, or None when it cannot be sent."""
    if len(f.attribute) != 1:
        return None
    column = f.attribute[0]
    ops = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}
    for kind, op in ops.items():
        if isinstance(f, kind):
            return f"{column} {op} {_literal(f.value)}"
    if isinstance(f, IsNotNull):
        return f"{column} IS NOT NULL"
    if isinstance(f, IsNull):
        return f"{column} IS NULL"
    if isinstance(f, In):
        return f"{column} IN ({', '.join(_literal(v) for v in f.value)})"
    return None


def _convert(value, dtype):
    """A service text value (or JSON scalar) as a value of the column type; NULL when it does not convert."""
    if value is None:
        return None
    try:
        if isinstance(dtype, BooleanType):
            return value if isinstance(value, bool) else {"true": True, "false": False}.get(str(value).strip().lower())
        if isinstance(dtype, (LongType, IntegerType)):
            return int(str(value).strip())
        if isinstance(dtype, DoubleType):
            number = float(str(value).strip())
            return number if math.isfinite(number) else None
        if isinstance(dtype, TimestampNTZType):
            return dt.datetime.fromisoformat(str(value).strip().replace("T", " "))
        if isinstance(dtype, StringType):
            return value if isinstance(value, str) else json.dumps(value)
    except ValueError:
        return None
    return value


class PageRange(InputPartition):
    """Records ``[start, stop)`` of the service's order, read by one task."""

    def __init__(self, start: int, stop: int):
        super().__init__((start, stop))
        self.start, self.stop = start, stop


class PagedServiceReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict, fetcher: Fetcher):
        self.schema = schema
        self.fetcher = fetcher
        self.url = options["url"]
        self.order = options.get("order")
        if not self.order:
            raise ValueError("option 'order' is required: pages of an unordered scan may overlap or skip rows")
        self.page_size = int(options.get("page_size", "1000"))
        self.pages_per_task = int(options.get("pages_per_task", "8"))
        self.max_records = int(options["max_records"]) if options.get("max_records") else None
        self.retries = int(options.get("retries", "3"))
        self.delay = float(options.get("delay", "0"))
        self.timeout = float(options.get("timeout", "10"))
        self.headers = json.loads(options.get("headers", "{}"))
        self.clauses = [options["where"]] if options.get("where") else []

    def _request(self, offset: int, limit: int, count: bool = False) -> dict:
        return {"url": self.url, "limit": limit, "offset": offset, "order": self.order, "count": count,
                "select": self.schema.fieldNames(), "where": " AND ".join(f"({c})" for c in self.clauses) or None,
                "timeout": self.timeout, "headers": self.headers}

    def _fetch(self, request: dict) -> list:
        for attempt in range(self.retries + 1):
            try:
                return self.fetcher(request)
            except Exception as error:
                if attempt == self.retries:
                    raise RuntimeError(f"page at offset {request['offset']} failed {attempt + 1} times") from error
                time.sleep(self.delay * (attempt + 1))
        return []

    def partitions(self):
        answer = self._fetch(self._request(0, 1, count=True))
        if not answer:
            raise RuntimeError("the service did not answer how many records there are")
        total = int(answer[0]["count"])
        if self.max_records is not None:
            total = min(total, self.max_records)
        step = self.page_size * self.pages_per_task
        return [PageRange(start, min(start + step, total)) for start in range(0, total, step)] or [PageRange(0, 0)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        offset = partition.start
        while offset < partition.stop:
            limit = min(self.page_size, partition.stop - offset)
            records = self._fetch(self._request(offset, limit))[:limit]
            if not records:
                raise RuntimeError(f"the page at offset {offset} is empty although the service counted at least {partition.stop} records")
            for record in records:
                yield tuple(_convert(record.get(f.name), f.dataType) for f in self.schema.fields)
            offset += len(records)
            if self.delay:
                time.sleep(self.delay)


class FeatureReader(PagedServiceReader):
    """The features of one GeoJSON document: place in the document, properties, geometry type and coordinates as text."""

    def partitions(self):
        return [InputPartition(0)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        document = self._fetch(self._request(0, 0) | {"document": True, "order": None, "select": None})
        if not isinstance(document, dict) or "features" not in document:
            raise RuntimeError("the service did not answer with a GeoJSON feature collection")
        for place, feature in enumerate(document["features"]):
            geometry = feature.get("geometry") or {}
            coordinates = geometry.get("coordinates")
            yield (place, json.dumps(feature.get("properties") or {}), geometry.get("type"),
                   None if coordinates is None else json.dumps(coordinates))


class FilteringPagedServiceReader(PagedServiceReader):
    """The reader with filter pushdown, for sessions that enable Python filter pushdown."""

    def pushFilters(self, filters):
        for f in filters:
            # The service holds numbers as text ('011'), so it and Spark agree only on columns of these types.
            field = self.schema[f.attribute[0]].dataType if len(f.attribute) == 1 else None
            clause = where_clause(f) if isinstance(field, (StringType, BooleanType, TimestampNTZType)) else None
            if clause is None:
                yield f
            else:
                self.clauses.append(clause)


def service_source(fetcher: Fetcher = http_fetch, default_schema: StructType | None = None,
                   reader_class: type[PagedServiceReader] = PagedServiceReader) -> type:
    """A data source class bound to a fetcher (and optionally a default schema)."""
    class PagedServiceDataSource(DataSource):
        @classmethod
        def name(cls):
            return "paged_service"

        def schema(self):
            if default_schema is None:
                raise ValueError("give the column schema with .schema(...)")
            return default_schema

        def reader(self, schema: StructType):
            return reader_class(schema, self.options, fetcher)

    return PagedServiceDataSource


def read_service(spark: SparkSession, url: str, schema: StructType, order: str, fetcher: Fetcher = http_fetch,
                 **options) -> DataFrame:
    """Read a paged endpoint into a DataFrame of ``schema``, one task per page range.

    ``schema`` names the columns to request (``$select``). Options: ``max_records``,
    ``where``, ``page_size``, ``pages_per_task``, ``retries``, ``delay``, ``timeout``.
    ``headers`` is a dict of HTTP headers, for example an account's key and secret.
    Filters on the result are sent to the service when the session sets
    ``spark.sql.python.filterPushdown.enabled``.
    """
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false").lower() == "true"
    return _load(spark, url, schema, fetcher, FilteringPagedServiceReader if pushdown else PagedServiceReader, order=order, **options)


def read_service_features(spark: SparkSession, url: str, schema: StructType, fetcher: Fetcher = http_fetch, **options) -> DataFrame:
    """Read the features of an endpoint that answers with one GeoJSON document.

    ``schema`` names the four columns: the feature's place in the document (long), and its
    properties, geometry type and coordinates (text; NULL without geometry). Options as in
    ``read_service``, without those on pages.
    """
    return _load(spark, url, schema, fetcher, FeatureReader, order="none", **options)


def _load(spark: SparkSession, url: str, schema: StructType, fetcher: Fetcher, reader_class: type, **options) -> DataFrame:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(service_source(fetcher, schema, reader_class))
    reader = spark.read.format("paged_service").schema(schema).option("url", url)
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, json.dumps(value) if isinstance(value, dict) else str(value))
    return reader.load()
