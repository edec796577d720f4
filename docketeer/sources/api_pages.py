"""A parallel source that follows paged API cursors and lands every response page.

Targets (a board read, a repository listing, ...) are dealt round-robin into input
partitions, so targets are fetched in parallel by the executors while the pages of one
target are fetched in order, as cursors require.  The caller supplies the transport: an object with
``fetch(target, cursor) -> (http_status, payload, next_cursor)`` that performs one
request, where ``next_cursor`` is None on the last page.  A failed page (status other
than 200, or no payload) is landed and ends its target, as later pages cannot be reached;
a cursor seen twice in one target also ends it, so a looping API cannot hang a task.

Two ways in: ``follow_cursors`` takes the targets as a DataFrame and fetches them with
``mapInArrow``, so a target list of any length stays distributed; ``read_api_pages`` is a
Python data source over a short list the caller holds (its partitions are planned on the
driver).

``streaming.page_harvest`` lands the pages in a table and continues there after a stop.

``harvest_api_pages`` needs no transport: it selects the landed responses of every repository and board
that following their cursors reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions.json_text import is_json
from ..functions.render import repository_id
from ..session import ship_package
from ..tables import read_table

PAGES_SCHEMA = (
    "kind string, target string, read_id bigint, page_no int, cursor string, http_status int, "
    "payload string, fetched_at timestamp, next_cursor string"
)
PAGES_AT_ONCE = 16  # pages a task holds before it hands them on


class _Targets(InputPartition):
    def __init__(self, targets: list[dict]):
        super().__init__(None)
        self.targets = targets


class _Reader(DataSourceReader):
    def __init__(self, targets: list[dict], transport, partitions: int):
        self.targets, self.transport, self.n = targets, transport, max(1, partitions)

    def partitions(self):
        chunks = [self.targets[i :: self.n] for i in range(min(self.n, len(self.targets)))]
        return [_Targets(c) for c in chunks] or [_Targets([])]

    def read(self, partition: _Targets):
        if hasattr(self.transport, "prepare") and partition.targets:
            self.transport.prepare(partition.targets)
        for t in partition.targets:
            yield from follow_target(dict(t), self.transport)


def follow_target(target: dict, transport) -> Iterator[tuple]:
    """Fetch one target page by page, yielding a row per page, until the last page, a
    failed page or a cursor seen before; ``next_cursor`` is null on the row that ends it.

    A target can name the number (``page_no``) of the page it has reached, the ``cursor`` that leads on
    from there and the cursors already ``seen``."""
    cursor = target.get("cursor")
    seen = {cursor, *(target.get("seen") or ())}
    for page_no in count((target.get("page_no") or 0) + 1):
        status, payload, next_cursor = transport.fetch(target, cursor)
        if status != 200 or payload is None or next_cursor in seen:
            next_cursor = None
        yield (
            target["kind"], target["target"], int(target["read_id"]), page_no, cursor, status, payload,
            datetime.now(timezone.utc), next_cursor,
        )
        if next_cursor is None:
            return
        seen.add(next_cursor)
        cursor = next_cursor


def api_pages_source(targets: list[dict], transport, partitions: int) -> type[DataSource]:
    """A data source class over ``targets`` (dicts with kind, target, read_id) fetched with
    ``transport`` in ``partitions`` parallel partitions; register it with
    ``spark.dataSource.register`` and read format ``api_pages``."""

    class ApiPages(DataSource):
        @classmethod
        def name(cls):
            return "api_pages"

        def schema(self):
            return PAGES_SCHEMA

        def reader(self, schema):
            return _Reader(targets, transport, partitions)

    return ApiPages


def read_api_pages(spark: SparkSession, targets: list[dict], transport, partitions: int | None = None) -> DataFrame:
    """Fetch every target; by default twice as many partitions as the cluster has cores."""
    n = partitions or 2 * spark.sparkContext.defaultParallelism
    ship_package(spark)
    spark.dataSource.register(api_pages_source(targets, transport, n))
    return spark.read.format("api_pages").load()


def follow_cursors(targets: DataFrame, transport, partitions: int | None = None, pages: int | None = None) -> DataFrame:
    """Fetch every target of ``targets`` (columns kind, target, read_id and, to continue one, those of
    ``follow_target``) by following its cursors, in parallel across partitions; one row per fetched page,
    at most ``pages`` of each target."""
    spark = targets.sparkSession
    ship_package(spark)
    n = partitions or 2 * spark.sparkContext.defaultParallelism

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.timestamp("us", "UTC"), pa.string()]
        names = [column.split()[0] for column in PAGES_SCHEMA.split(", ")]
        for batch in batches:
            chunk = batch.to_pylist()
            if hasattr(transport, "prepare") and chunk:
                transport.prepare(chunk)
            rows = (page for target in chunk for page in islice(follow_target(target, transport), pages))
            while some := list(islice(rows, PAGES_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], names)

    return targets.repartition(n, "target", "read_id").mapInArrow(fetch, PAGES_SCHEMA)


def harvest_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed responses that following cursors reaches, for every repository and board.

    Of a board read these are its pages in order, up to the first that failed or names no next page, each
    with the cursor that leads to it.  A repository or board lookup is answered by a single page."""
    pages = read_table(spark, root, "item_pages")
    whole = F.when((F.col("http_status") == 200) & is_json(F.col("payload")), F.col("payload"))
    info = lambda name: F.get_json_object(whole, f"$.data.node.items.pageInfo.{name}")
    read = Window.partitionBy("fetch_id").orderBy("page_no", "page_id")
    last = F.col("end").isNull() | ~F.coalesce(F.col("more") == "true", F.lit(False))
    stops = F.count_if(last).over(read.rowsBetween(Window.unboundedPreceding, -1))
    # the order is worked out on small rows, so that no payload is sorted
    ordered = pages.select("fetch_id", "page_no", "page_id", info("endCursor").alias("end"), info("hasNextPage").alias("more"))
    ordered = ordered.select("page_id", F.row_number().over(read).alias("seq"), F.lag("end").over(read).alias("cursor"), stops.alias("stops"))
    reached = ordered.where(F.coalesce("stops", F.lit(0)) == 0)
    items = pages.drop("page_no").join(reached, "page_id").select(
        F.lit("items").alias("kind"), F.col("project_id").alias("target"), F.col("fetch_id").alias("read_id"),
        F.col("seq").alias("page_no"), "cursor", "http_status", "payload",
    )
    lookups = read_table(spark, root, "catalog_pages").select(
        "kind", F.coalesce("project_id", repository_id(F.col("org"), F.col("repo"))).alias("target"), F.col("page_id").alias("read_id"),
        F.lit(1).alias("page_no"), F.lit(None).cast("string").alias("cursor"), "http_status", "payload",
    )
    return items.unionByName(lookups)


# Reference SQL (DuckDB): the landed pages a cursor-following harvest reaches in each read —
# pages in order, up to and including the first failed page or the first without a next page,
# each requested with the end cursor of the page before it — and every repository and board lookup.
REACHABLE_PAGES_SQL = """
WITH pages AS (
  SELECT fetch_id, project_id, page_no, page_id, http_status, payload,
         http_status <> 200 OR payload IS NULL AS failed,
         CASE WHEN http_status = 200 AND coalesce(json_valid(payload), false)
              THEN json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.data.node.items.pageInfo.endCursor') END AS end_cursor,
         CASE WHEN http_status = 200 AND coalesce(json_valid(payload), false)
              THEN coalesce(json_extract_string(CASE WHEN json_valid(payload) THEN payload END,
                                                '$.data.node.items.pageInfo.hasNextPage') = 'true', false)
              ELSE false END AS more
  FROM item_pages),
ordered AS (
  SELECT *, row_number() OVER w AS seq,
         lag(end_cursor) OVER w AS cursor,
         coalesce(sum(CASE WHEN failed OR NOT more OR end_cursor IS NULL THEN 1 ELSE 0 END)
                  OVER (PARTITION BY fetch_id ORDER BY page_no, page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops_before
  FROM pages
  WINDOW w AS (PARTITION BY fetch_id ORDER BY page_no, page_id))
SELECT 'items' AS kind, project_id AS target, fetch_id AS read_id, CAST(seq AS INTEGER) AS page_no, cursor,
       http_status, payload
FROM ordered
WHERE stops_before = 0
UNION ALL
SELECT kind, coalesce(project_id, org || '/' || repo), page_id, 1, NULL, http_status, payload
FROM catalog_pages
"""
