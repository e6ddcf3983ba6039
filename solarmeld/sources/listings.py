"""The API's station and device lists as Spark data sources.

    connect(spark, transport_factory)
    spark.read.format("station_list").option("run_id", "r1").load()
    spark.read.format("device_list").load().filter("ps_id IN (1000001, 1000002)")

Rows are landed pages: the unparsed answer of each call.  Every read calls the
API, so write what is read before using it (``land`` does).  A list of many
pages is read by several tasks, which together keep to one call per
``delay_seconds``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from solarmeld.sources import api

# Tasks run this module's code without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Pages(InputPartition):
    """Pages of one or more listings to ask for, and rows that planning already got."""

    stations: tuple[int, ...] = ()
    first: int = 1
    last: int | None = None
    known: list[dict] = field(default_factory=list)


class ListReader(DataSourceReader):
    endpoint: str
    page_size: int

    def __init__(self, transport_factory, options: dict):
        self.transport_factory = transport_factory
        self.run_id = options.get("run_id")
        self.tasks = int(options.get("tasks", 1))
        self.delay = float(options.get("delay_seconds", api.REQUEST_DELAY_SECONDS))
        self.page_size = int(options.get("page_size", self.page_size))

    def pages(self, tasks: int, base: dict, meta: dict, first: int = 1, last: int | None = None) -> Iterator[dict]:
        caller = api._Caller(self.transport_factory(), self.delay * tasks)
        return api.listed_pages(caller, self.endpoint, base, self.page_size, {"run_id": self.run_id, **meta}, first, last)


def landed_row(row: dict) -> tuple:
    return tuple(row.get(name) for name in api.LANDED.fieldNames())


class StationReader(ListReader):
    """The first page tells how many there are; the others are dealt over the tasks as ranges."""

    endpoint, page_size = api.STATION_ENDPOINT, api.STATION_PAGE_SIZE

    def partitions(self) -> list[Pages]:
        known = list(self.pages(1, {}, {}, 1, 1))
        objects, count = api.page_objects(known[-1])
        if len(objects) < self.page_size or len(objects) == count:
            return [Pages(first=2, last=1, known=known)]
        if count is None or count < len(objects):
            return [Pages(first=2, known=known)]
        last = -(-count // self.page_size)
        size = -(-(last - 1) // self.tasks)
        return [Pages(first=first, last=min(first + size - 1, last), known=known if first == 2 else [])
                for first in range(2, last + 1, size)]

    def read(self, partition: Pages) -> Iterator[tuple]:
        yield from map(landed_row, partition.known)
        yield from map(landed_row, self.pages(self.tasks, {}, {}, partition.first, partition.last))


class DeviceReader(ListReader):
    """One listing for each station that the query asks for.

    Stations come from the option ``ps_ids`` (separated by commas), from a
    filter on ``ps_id``, or are those in both.
    """

    endpoint, page_size = api.DEVICE_ENDPOINT, api.DEVICE_PAGE_SIZE

    def __init__(self, transport_factory, options: dict):
        super().__init__(transport_factory, options)
        given = options.get("ps_ids")
        self.stations = None if given is None else {int(ps_id) for ps_id in given.split(",") if ps_id.strip()}

    def pushFilters(self, filters):
        for condition in filters:
            match condition:
                case EqualTo(("ps_id",), value):
                    self._keep({value})
                case In(("ps_id",), values):
                    self._keep({value for value in values if value is not None})
                case IsNotNull(("ps_id",)):
                    pass
                case _:
                    yield condition

    def _keep(self, stations: set[int]) -> None:
        self.stations = stations if self.stations is None else self.stations & stations

    def partitions(self) -> list[Pages]:
        if self.stations is None:
            raise ValueError("name the stations, by a filter on ps_id or the option ps_ids")
        size = max(1, -(-len(self.stations) // self.tasks))
        return [Pages(stations=some) for some in batched(sorted(self.stations), size)] or [Pages()]

    def read(self, partition: Pages) -> Iterator[tuple]:
        for ps_id in partition.stations:
            yield from map(landed_row, self.pages(self.tasks, {"ps_id": str(ps_id)}, {"ps_id": ps_id}))


def connect(spark: SparkSession, transport_factory) -> None:
    """Register the sources ``station_list`` and ``device_list`` for an API connection.

    ``transport_factory`` is called in each task, as for ``api.fetch_minute_data``.
    """
    def source(title: str, reader: type[ListReader]) -> type[DataSource]:
        class Source(DataSource):
            @classmethod
            def name(cls):
                return title

            def schema(self):
                return api.LANDED

            def reader(self, schema):
                return reader(transport_factory, self.options)

        return Source

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source("station_list", StationReader))
    spark.dataSource.register(source("device_list", DeviceReader))


def land(pages: DataFrame, landing_path: str) -> DataFrame:
    """Call the API once and keep the answers; returns all that has landed there."""
    return api._land(pages.sparkSession, pages, landing_path)


def fetch_station_list(spark: SparkSession, run_id: str, transport_factory, landing_path: str, **options) -> DataFrame:
    """Land every page of the station list; options are those of the source."""
    connect(spark, transport_factory)
    return land(spark.read.format("station_list").options(run_id=run_id, **options).load(), landing_path)
