"""Streaming maintenance of the line fact, per-order totals and the sales report.

Sources are folders of Parquet files read with ``readStream`` and the declared raw
schema; each query keeps its progress in a checkpoint under the session's
``spark.checkpoint.dir`` (the shared folder the cluster names), so a restarted query
resumes where it stopped without losing or repeating input.

* The line fact joins each micro-batch of arriving lines to the order headers as stored
  at that moment and writes the batch to its own partition of a table.
* Per-order totals are a stateful streaming aggregation in update mode, kept in the
  RocksDB state store (state grows with the number of orders and must not live on the
  JVM heap). No watermark is set: a late line still updates its order. Each micro-batch's
  updated rows go to their own ``batch_id`` partition with ``INSERT OVERWRITE``, so a
  replayed batch replaces its own output; the current totals are the latest row per key.
* The sales report is fed by headers and lines unioned into one stream; each micro-batch
  stores its headers and per-order partial line totals and rewrites only the report
  quarters that hold an order it touched (see ``SalesReportStream``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import GROSS_REVENUE_TYPE, ORDER_NET_TYPE, QUANTITY_SUM_TYPE, quarter_start
from starmart.operators import lines, orders, sales, staging
from starmart.operators.lines import LINE_FACT_COLUMNS
from starmart.operators.orders import ORDER_FACT_COLUMNS
from starmart.operators.sales import SALES_REPORT_COLUMNS
from starmart.plans.publish import Namespace
from starmart.sources.schemas import RAW_SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TOTAL_COLUMNS = ORDER_FACT_COLUMNS[:1] + ORDER_FACT_COLUMNS[7:]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming queries need a shared checkpoint folder")
    return root.rstrip("/")


def source_stream(
    spark: SparkSession, folder: str, name: str, file_pattern: str = "*.parquet", max_files_per_trigger: int = 0
) -> DataFrame:
    """Parquet files of raw source ``name`` arriving in ``folder`` (matching ``file_pattern``)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def line_fact_rows(line_rows: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """The line fact (without audit stamps) over raw lines and the stored headers."""
    revenue = lines.int_lineitem_revenue(staging.stg_lineitems(line_rows))
    return lines.attach_headers(revenue, stg_orders).select(*LINE_FACT_COLUMNS)


def start_line_fact(
    line_stream: DataFrame,
    headers: Callable[[], DataFrame],
    ns: Namespace,
    table: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Append the line fact of arriving lines to ``ns.table``, partitioned by micro-batch.

    ``headers`` returns the staged order headers as stored now; it is called for every
    micro-batch, so headers that land while the stream runs are joined too (a plain
    stream-static join would keep the file listing of its start). Each batch overwrites
    its own ``batch_id`` partition, so a replayed batch never appends twice.
    """
    ns.ensure()
    if not ns.has(table):
        schema = line_fact_rows(_empty_raw(ns.spark, "raw_lineitem"), headers()).schema
        schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        (
            ns.spark.createDataFrame([], schema)
            .write.format("parquet")
            .partitionBy("batch_id")
            .saveAsTable(ns.qualified(table))
        )
    write = _overwrite_batch(ns, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(line_fact_rows(batch, headers()), batch_id)

    writer = line_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_line_fact(ns: Namespace, table: str) -> DataFrame:
    """The line fact written by ``start_line_fact``, without its batch column."""
    return ns.table(table).select(*LINE_FACT_COLUMNS)


def order_totals_rows(line_stream: DataFrame) -> DataFrame:
    """Running per-order line count and sums over arriving raw lines (NULL key one group)."""
    return orders.line_totals(lines.int_lineitem_revenue(staging.stg_lineitems(line_stream)))


def _ensure_batch_table(ns: Namespace, table: str, template: DataFrame) -> None:
    if ns.has(table):
        return
    schema = T.StructType([*template.schema.fields, T.StructField("batch_id", T.LongType(), True)])
    empty = template.sparkSession.createDataFrame([], schema)
    empty.write.format("parquet").partitionBy("batch_id").saveAsTable(ns.qualified(table))


def _overwrite_batch(ns: Namespace, table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        view = f"__batch_{ns.name}_{table}"
        batch.createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in batch.columns)
        batch.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {ns.qualified(table)} PARTITION (batch_id = {int(batch_id)}) "
            f"SELECT {cols} FROM `{view}`"
        )
        batch.sparkSession.catalog.dropTempView(view)

    return write


def start_order_totals(
    line_stream: DataFrame,
    ns: Namespace,
    table: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Keep per-order totals of arriving lines, writing each batch's updated orders."""
    spark = line_stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ns.ensure()
    totals = order_totals_rows(line_stream)
    _ensure_batch_table(ns, table, totals)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_batch(ns, table))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(stored: DataFrame) -> DataFrame:
    """The latest written totals per order key (one aggregation, map-side combined)."""
    latest = F.max(F.struct("batch_id", *TOTAL_COLUMNS[1:])).alias("__t")
    return stored.groupBy("order_key").agg(latest).select("order_key", *[F.col(f"__t.{c}") for c in TOTAL_COLUMNS[1:]])


class SalesReportStream:
    """Order headers and lines arriving as one stream keep a stored sales report current.

    Both sources are read as streams and unioned, so a single query with one checkpoint
    and one ``foreachBatch`` writer handles them; a line may arrive before its header.
    Each micro-batch

    1. stores its staged headers in the partitions (order quarter, batch id) of the header
       store, and per-order partial line totals in partition (batch id) of the totals
       store, both with ``INSERT OVERWRITE``, so a replayed batch replaces its own rows;
    2. finds the quarters holding any header of an order the batch touched (the batch's
       own headers included); a new header changes its order's number of copies, a new
       line its totals, and nothing else;
    3. recomputes the report rows of those quarters only, from their headers (partition
       pruned), the summed partial totals and the copy counts of their orders, and
       overwrites those quarter partitions of the stored report.

    Partial totals add up, so no streaming state store is needed, and the work per batch
    is bounded by the quarters it touches rather than by all orders.
    """

    HEADERS = "stream_order_headers"
    TOTALS = "stream_order_line_partials"
    REPORT = "mart_sales_by_nation_quarter"

    def __init__(self, ns: Namespace, dim_customers: DataFrame | Callable[[], DataFrame], checkpoint: str):
        """``dim_customers`` is the customer dimension, or a function returning it as stored
        now (called at every refresh, so customers that land while streaming are seen)."""
        self.ns = ns
        self._customers = dim_customers if callable(dim_customers) else (lambda: dim_customers)
        self.checkpoint = checkpoint.rstrip("/")

    def _arrivals(self, header_stream: DataFrame, line_stream: DataFrame) -> DataFrame:
        headers = staging.stg_orders(header_stream).select(
            F.lit("header").alias("kind"),
            "*",
            quarter_start("order_date").alias(QUARTER),
        )
        revenue = lines.int_lineitem_revenue(staging.stg_lineitems(line_stream))
        line_rows = revenue.select(
            F.lit("line").alias("kind"), "order_key", "quantity", "net_revenue", "gross_revenue"
        )
        return headers.unionByName(line_rows, allowMissingColumns=True)

    def _create_tables(self, spark: SparkSession) -> None:
        self.ns.ensure()
        header_fields = [*staging.stg_orders(_empty_raw(spark, "raw_orders")).schema.fields]
        shapes = {
            self.HEADERS: (
                T.StructType([*header_fields, T.StructField(QUARTER, T.DateType()), T.StructField("batch_id", T.LongType())]),
                (QUARTER, "batch_id"),
            ),
            self.TOTALS: (
                T.StructType([*_TOTALS_SCHEMA.fields, T.StructField("batch_id", T.LongType())]),
                ("batch_id",),
            ),
            self.REPORT: (
                T.StructType(
                    [f for f in _REPORT_SCHEMA.fields if f.name != QUARTER] + [T.StructField(QUARTER, T.DateType())]
                ),
                (QUARTER,),
            ),
        }
        for table, (schema, partitions) in shapes.items():
            if not self.ns.has(table):
                (
                    spark.createDataFrame([], schema)
                    .write.format("parquet")
                    .partitionBy(*partitions)
                    .option("partitionOverwriteMode", "dynamic")
                    .saveAsTable(self.ns.qualified(table))
                )

    def _overwrite(self, table: str, rows: DataFrame, partitions: tuple[str, ...]) -> None:
        stored_cols = self.ns.table(table).columns
        view = f"__stream_{self.ns.name}_{table}"
        rows.createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in stored_cols)
        rows.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self.ns.qualified(table)} PARTITION ({', '.join(partitions)}) "
            f"SELECT {cols} FROM `{view}`"
        )
        rows.sparkSession.catalog.dropTempView(view)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        headers = batch.where(F.col("kind") == "header").select(*STAGED_ORDER_COLUMNS, QUARTER)
        line_rows = batch.where(F.col("kind") == "line")
        self._overwrite(self.HEADERS, headers.withColumn("batch_id", F.lit(batch_id)), (QUARTER, "batch_id"))
        partials = orders.line_totals(line_rows).withColumn("batch_id", F.lit(batch_id))
        self._overwrite(self.TOTALS, partials, ("batch_id",))
        touched = batch.select("order_key").where(F.col("order_key").isNotNull()).distinct()
        stored = self.ns.table(self.HEADERS)
        quarters = (
            stored.join(touched, on="order_key", how="left_semi")
            .select(QUARTER)
            .unionByName(headers.select(QUARTER))
            .distinct()
            .collect()
        )
        batch.unpersist()
        if quarters:
            self.refresh([r[QUARTER] for r in quarters])

    def refresh(self, quarters: list | None = None) -> None:
        """Recompute and overwrite the report rows of ``quarters`` (all quarters if None)."""
        headers = self.ns.table(self.HEADERS)
        selected = headers
        if quarters is not None:
            dated = [q for q in quarters if q is not None]
            cond = F.col(QUARTER).isin(dated) if dated else F.lit(False)
            if any(q is None for q in quarters):
                cond = cond | F.col(QUARTER).isNull()
            selected = headers.where(cond)
        keys = selected.select("order_key").where(F.col("order_key").isNotNull()).distinct()
        copies = headers.join(keys, on="order_key", how="left_semi").select(*STAGED_ORDER_COLUMNS)
        partials = self.ns.table(self.TOTALS).join(keys, on="order_key", how="left_semi")
        totals = partials.groupBy("order_key").agg(
            F.sum("line_item_count").cast("bigint").alias("line_item_count"),
            F.sum("total_quantity").cast(QUANTITY_SUM_TYPE).alias("total_quantity"),
            F.sum("net_revenue").cast(ORDER_NET_TYPE).alias("net_revenue"),
            F.sum("gross_revenue").cast(GROSS_REVENUE_TYPE).alias("gross_revenue"),
        )
        fact = orders.fct_orders_from_totals(selected.select(*STAGED_ORDER_COLUMNS), totals, copies)
        report = sales.mart_sales_by_nation_quarter(fact, self._customers())
        stored_cols = self.ns.table(self.REPORT).columns
        self._overwrite(self.REPORT, report.select(*stored_cols), (QUARTER,))

    def report(self) -> DataFrame:
        """The stored report, sorted by nation, region and quarter."""
        keys = ["nation_name", "region_name", QUARTER]
        return self.ns.table(self.REPORT).select(*SALES_REPORT_COLUMNS).orderBy(*[F.asc_nulls_last(k) for k in keys])

    def start(self, header_stream: DataFrame, line_stream: DataFrame, once: bool = False) -> StreamingQuery:
        """Start the stream; every micro-batch updates the stores and the touched quarters."""
        self._create_tables(header_stream.sparkSession)
        writer = (
            self._arrivals(header_stream, line_stream)
            .writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._process)
        )
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, header_stream: DataFrame, line_stream: DataFrame) -> DataFrame:
        """Process every row available now; return the stored report."""
        self.start(header_stream, line_stream, once=True).awaitTermination()
        return self.report()


def _empty_raw(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], RAW_SCHEMAS[name])


QUARTER = "order_quarter"
STAGED_ORDER_COLUMNS = tuple(dst for _, dst in staging.STAGED_COLUMNS["stg_orders"])
_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("order_key", T.LongType()),
        T.StructField("line_item_count", T.LongType()),
        T.StructField("total_quantity", T.DecimalType(22, 2)),
        T.StructField("net_revenue", T.DecimalType(36, 4)),
        T.StructField("gross_revenue", T.DecimalType(38, 6)),
    ]
)
_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("nation_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("order_quarter", T.DateType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("customer_count", T.LongType()),
        T.StructField("net_revenue", T.DecimalType(38, 4)),
        T.StructField("gross_revenue", T.DecimalType(38, 6)),
        T.StructField("avg_order_value", T.DecimalType(38, 6)),
    ]
)
