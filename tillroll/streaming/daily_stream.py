"""Keeping the daily rollup and the KPIs current as sales lines stream in.

Pipeline:

1. Lines are joined to products, categories and regions (stream-static joins) and
   lines recorded more than the allowed lateness after their sale are dropped.
2. Each line is cleaned on its own (defaults, validity, clamping, reconciliation,
   profit) into integer contributions: cents of revenue and profit, units, and
   hundredths of a discount point.
3. A streaming aggregation keyed by ``transaction_id`` (all NULL ids one key) keeps the line
   recorded first (smallest ``created_at``, then ``id``). Its state lives in the state store, so a
   batch touches only the transactions it brings, however long the stream has run.
4. In ``foreachBatch``, new first lines count with sign +1. Where one takes the place of a line that an
   earlier batch counted, which is rare, that line is looked up and counts with sign -1.
5. The signed contributions are added to the stored sums per product, region and day. Only files holding
   these keys are rewritten. The current daily rows of the keys are written as the batch's changes, and the
   months they lie in go to an optional callback (the KPI refresh).

The daily rollup is made of the sums; sums of integers make every ratio exact.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import wall_clock_micros
from tillroll.functions.decimals import MONEY, PERCENT, dec, nearest_quotient
from tillroll.operators.cleaning import clamped_discount, expected_total, needs_repair
from tillroll.operators.dimensions import categorised_products, product_side, small_dimension
from tillroll.operators.rollups import DAILY_COLUMNS
from tillroll.sources.schemas import DAILY_STORE, SALES_TRANSACTIONS
from tillroll.sources.store import Store

SUMS = "streamed_sums"
_SUM_KEYS = ("product_id", "region_id", "metric_date")
_MEASURES = ("revenue_cents", "units", "discount_hundredths", "profit_cents")
_FIRST_LINES = ("transaction_id string, created_us long, id long, valid boolean, product_id long, region_id long, "
                "metric_date date, revenue_cents long, units long, discount_hundredths long, profit_cents long, "
                "batch_time long, first_time long, batch long")
# Only a batch's changes to the state go into the checkpoint at its end; whole states follow in the background.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LATENESS_UNITS = {"day": 86_400, "days": 86_400, "hour": 3_600, "hours": 3_600,
                   "minute": 60, "minutes": 60, "second": 1, "seconds": 1}


def _lateness_seconds(lateness: str) -> int:
    amount, unit = lateness.split()
    if unit not in _LATENESS_UNITS:
        raise ValueError(f"lateness unit must be one of {sorted(_LATENESS_UNITS)}, got {unit!r}")
    return int(amount) * _LATENESS_UNITS[unit]


def read_sales_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Sales lines as a stream of Parquet files, oldest file first.

    ``path`` is a folder that files land in, or a single landed file. It is read as a
    one-name glob under its parent folder, which the file source accepts for both.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    return (spark.readStream.schema(SALES_TRANSACTIONS).option("maxFilesPerTrigger", files_per_batch)
            .option("basePath", parent).parquet(f"{parent}/{{{name}}}"))


def line_contributions(lines: DataFrame, products: DataFrame, categories: DataFrame,
                       regions: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per-line cleaned contributions of the lines recorded within ``lateness`` of their sale."""
    seconds = _lateness_seconds(lateness)
    prods = categorised_products(products, categories, F.col("id").alias("product_id"),
                                 F.col("cost").alias("product_cost"), "category_id")
    regs = small_dimension(regions.select(F.col("id").alias("region_id")))
    joined = lines.join(product_side(prods), "product_id", "inner").join(regs, "region_id", "inner")
    on_time = joined.where(
        F.col("created_at").isNotNull()
        & (F.col("created_at") <= F.col("transaction_date") + F.make_dt_interval(secs=F.lit(seconds)))
    )
    discount = clamped_discount(F.coalesce(F.col("discount_pct"), dec("0.00")))
    expected = expected_total(F.col("unit_price"), F.col("quantity"), discount)
    total = F.when(needs_repair(F.col("total_amount"), expected), expected).otherwise(
        F.col("total_amount").cast(MONEY))
    valid = (F.col("quantity") > 0) & (F.col("total_amount") > 0) & (F.col("unit_price") > 0)
    profit = total - (F.col("product_cost") * F.col("quantity")).cast(MONEY)
    return on_time.select(
        "transaction_id", "id", "product_id", "region_id",
        wall_clock_micros(F.col("created_at")).alias("created_us"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.to_date("transaction_date").alias("metric_date"),
        (total * 100).cast("long").alias("revenue_cents"),
        F.col("quantity").cast("long").alias("units"),
        (discount * 100).cast("long").alias("discount_hundredths"),
        (profit * 100).cast("long").alias("profit_cents"),
    )


def first_recorded_lines(contributions: DataFrame) -> DataFrame:
    """Per transaction the line recorded first so far, with the times of the batches that brought lines of it.

    ``line.batch_time`` is that of the batch the first line came in, ``first_time`` that of the transaction's first
    batch and ``batch_time`` that of its latest. The aggregation combines lines before the shuffle and keeps
    one line per transaction, so a hot key stays cheap. Transactions are kept for good, which makes the result
    exact however late a copy lands.
    """
    timed = contributions.withColumn("batch_time", F.unix_millis(F.current_timestamp()))
    return timed.groupBy("transaction_id").agg(
        F.min(F.struct("created_us", "id", "valid", *_SUM_KEYS, *_MEASURES, "batch_time")).alias("line"),
        F.min("batch_time").alias("first_time"), F.max("batch_time").alias("batch_time"))


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """Daily rows from summed integer contributions; keys with no remaining lines drop out."""
    hundredths = lambda whole, out: (whole.cast("decimal(20,0)") * dec("0.01")).cast(out)
    orders, revenue, profit = F.col("orders"), F.col("revenue_cents"), F.col("profit_cents")
    return sums.where(orders > 0).select(
        "product_id", "region_id", "metric_date",
        hundredths(revenue, MONEY).alias("total_revenue"),
        F.col("units").alias("total_units_sold"),
        orders.alias("total_orders"),
        hundredths(nearest_quotient(revenue, orders), MONEY).alias("avg_order_value"),
        hundredths(nearest_quotient(F.col("discount_hundredths"), orders), PERCENT).alias("avg_discount_pct"),
        hundredths(profit, MONEY).alias("gross_profit"),
        F.when(revenue > 0, hundredths(nearest_quotient(profit.cast("decimal(20,0)") * 10000, revenue.cast("decimal(20,0)")), PERCENT))
        .otherwise(dec("0.00").cast(PERCENT)).alias("profit_margin"),
    )


def added_up(*parts: DataFrame) -> DataFrame:
    """Sums per product, region and day over several tables of sums."""
    rows = parts[0].select(*_SUM_KEYS, "orders", *_MEASURES)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*rows.columns))
    return rows.groupBy(*_SUM_KEYS).agg(*[F.sum(m).cast("long").alias(m) for m in ("orders", *_MEASURES)])


class DailyStream:
    """The streaming daily rollup, kept as the table ``streamed_sums`` of a store.

    Each batch writes the first lines it brought to a folder named by the batch id, then publishes the new sums,
    the callback's tables and its own number as one version of the store. A batch replayed after a failure
    rewrites its folder and, if its version was published, stops there, so nothing counts twice.
    """

    def __init__(self, spark: SparkSession, root: str, store: Store | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = store or Store(spark, self.root)
        self.changes_path = f"{self.root}/daily_changes"
        self.lines_path = f"{self.root}/first_lines"
        self.checkpoint = f"{self.root}/checkpoint"

    def _first_lines(self, *batches: int) -> DataFrame:
        """First lines as the given batches brought them, or all."""
        reader = self.spark.read.schema(_FIRST_LINES).option("basePath", self.lines_path)
        return reader.parquet(*[f"{self.lines_path}/batch={b}" for b in batches] or [self.lines_path])

    def daily(self, months: list | None = None) -> DataFrame:
        """The current daily rollup, of some months or all."""
        if not self.store.exists(SUMS):
            return self.spark.createDataFrame([], DAILY_STORE)
        return daily_from_sums(self.store.read(SUMS, months)).select(*DAILY_COLUMNS)

    def changes(self, batch_id: int) -> DataFrame:
        """The daily rows a batch changed, with their values after that batch."""
        return self.spark.read.schema(DAILY_STORE).parquet(f"{self.changes_path}/batch={batch_id}")

    def replaced_lines(self, batch_id: int) -> DataFrame | None:
        """The lines that counted so far for transactions whose first line changed in this batch, if there are any."""
        replaced = self._first_lines(batch_id).where("first_time < batch_time").select(
            F.col("transaction_id").alias("_id"), "first_time")
        since = replaced.agg(F.min("first_time")).first()[0]
        if since is None:
            return None
        # A batch's files share one batch time, so the scan skips those before the oldest transaction in question.
        earlier = self._first_lines().where((F.col("batch") < batch_id) & (F.col("batch_time") >= since))
        same_id = F.col("transaction_id").eqNullSafe(F.col("_id"))
        latest_first = F.min(F.struct("created_us", "id", "valid", *_SUM_KEYS, *_MEASURES))
        return earlier.join(replaced, same_id).groupBy("transaction_id").agg(latest_first.alias("line")).select("line.*")

    def _apply(self, transactions: DataFrame, batch_id: int, on_change: Callable[[list, int], None] | None) -> None:
        # The one action on the streamed rows: it also advances the state store.
        (transactions.where("line.batch_time = batch_time").select("transaction_id", "line.*", "first_time")
         .write.mode("overwrite").parquet(f"{self.lines_path}/batch={batch_id}"))
        done = self.store.mark("streamed_batch")
        if done is not None and done >= batch_id:
            return
        signed = self._first_lines(batch_id).where("valid").withColumn("orders", F.lit(1))
        replaced = self.replaced_lines(batch_id)
        if replaced is not None:
            taken_back = replaced.where("valid").withColumns({m: -F.col(m) for m in _MEASURES}).withColumn("orders", F.lit(-1))
            signed = signed.unionByName(taken_back, allowMissingColumns=True)
        deltas, path = self.store.stage(self.store.with_month(SUMS, added_up(signed)), f"stream-batch-{batch_id}")
        with self.store.commit(streamed_batch=batch_id):
            months = list(self.store.merge(SUMS, deltas, _SUM_KEYS, added_up))
            if months:
                current = self.store.read(SUMS, months).join(deltas.select(*_SUM_KEYS), list(_SUM_KEYS), "left_semi")
                daily_from_sums(current).select(*DAILY_COLUMNS).write.mode("overwrite").parquet(
                    f"{self.changes_path}/batch={batch_id}")
                if on_change is not None:
                    on_change(months, batch_id)
        self.store.remove_staging(path)

    def start(self, contributions: DataFrame,
              on_change: Callable[[list, int], None] | None = None,
              trigger: dict | None = None):
        """Start the streaming query; ``trigger`` defaults to processing what is available.

        The state is kept by RocksDB, on the executors' disks and in the checkpoint, not in their memory. Batches are
        told apart by their start times, so the clock must not lie before that of an earlier run.
        """
        last = self.store.mark("streamed_batch")
        if last is not None:
            reached = self._first_lines(last).agg(F.max("batch_time")).first()[0]
            if reached is not None and reached >= time.time() * 1000:
                raise ValueError(f"the clock is behind the last batch, which started {reached} ms after 1970")
        writer = (first_recorded_lines(contributions).writeStream.outputMode("update")
                  .option("checkpointLocation", self.checkpoint)
                  .foreachBatch(lambda df, batch_id: self._apply(df, batch_id, on_change))
                  .trigger(**(trigger or {"availableNow": True})))
        # Each part of the state costs a batch several files, so there are no more parts than tasks that run at once.
        parts = "spark.sql.shuffle.partitions"
        settings = STATE_SETTINGS | {parts: str(min(int(self.spark.conf.get(parts)), self.spark.sparkContext.defaultParallelism))}
        before = {name: self.spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            self.spark.conf.set(name, value)
        try:
            return writer.start()  # the query keeps the settings it starts with
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)
