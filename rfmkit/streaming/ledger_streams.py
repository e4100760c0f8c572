"""Structured Streaming jobs over arriving invoice-line exports and the customer change feed.

Every job reads its source with ``readStream`` and a declared schema, runs
until the input available at start is processed (``availableNow``) and can
be restarted from its checkpoint at any point:

* appends (ingest, late lines) use Spark's file sink, which is
  exactly-once through its own commit log;
* dedup appends what its output does not hold yet, so a replayed batch adds nothing twice;
* upserts (running totals, daily and hourly totals, the customer table,
  alerts, the profile refresh) run in ``foreachBatch`` and commit through
  :class:`rfmkit.streaming.state.CommittedState`, which skips a replayed batch.

Distinct counts that must hold across batches (buyers, invoices) keep the
set of pairs seen so far as part of the state, so an invoice spread over two
batches counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rfmkit.functions.dates import hour_start
from rfmkit.functions.money import line_amount
from rfmkit.plans import ledger as ledger_plans
from rfmkit.plans import profile as prof
from rfmkit.plans import shoppers
from rfmkit.plans.segments import publish_segment_view
from rfmkit.sources.files import exists, is_folder
from rfmkit.sources.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA, absent_mark, check_files, checked, marked
from rfmkit.sources.tables import SHOPPER_UPDATES_SCHEMA
from rfmkit.streaming.state import CommittedState

DEC = DecimalType(38, 4)
LATE_HOURS = 48


# --- sources -----------------------------------------------------------------------


def source_of(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern to stream table ``name`` of a tables folder from.

    A table stored as a folder of files is streamed from that folder; a table
    stored as one file is streamed from the tables folder with a file filter.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return path, None
    return tables_dir, f"{name}.parquet"


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files with a declared schema.

    A file that lacks a column fails the stream, also one that arrives while it runs. (A type in which
    every value is ordinary, such as boolean, can only be checked in the files present at start.)
    """
    batch = spark.read
    if pattern:
        batch = batch.option("pathGlobFilter", pattern)
    check_files(batch.parquet(folder), lambda s: batch.schema(s).parquet(folder), schema, folder)
    if all(absent_mark(f.dataType) for f in schema.fields):
        stream, columns = spark.readStream.schema(marked(schema)), [checked(f) for f in schema.fields]
    else:
        stream, columns = spark.readStream.schema(schema), [f.name for f in schema.fields]
    if pattern:
        stream = stream.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(folder).select(columns)


def _run(writer, checkpoint: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _await(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- null-safe key helpers ------------------------------------------------------------


def _on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _add_distinct_counts(
    state: CommittedState, totals: DataFrame, pairs: DataFrame, keys: list[str], value: str, out: str
) -> tuple[DataFrame, DataFrame]:
    """Count values new to each key; return (batch totals with the count, all pairs so far)."""
    old_pairs = state.read("pairs")
    fresh = pairs.where(F.col(value).isNotNull()).dropDuplicates(keys + [value])
    new_pairs = fresh.join(old_pairs, _on(fresh, old_pairs, keys + [value]), "left_anti")
    counts = new_pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    joined = totals.join(counts.withColumnsRenamed({k: f"_k_{k}" for k in keys}),
                         [totals[k].eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left")
    with_counts = joined.drop(*[f"_k_{k}" for k in keys]).withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast(LongType()))
    return with_counts, old_pairs.unionByName(new_pairs.select(old_pairs.columns))


def _combine(old: DataFrame, batch: DataFrame, keys: list[str], rules: dict[str, str]) -> DataFrame:
    both = old.unionByName(batch.select(old.columns))
    aggs = [getattr(F, rule)(c).alias(c) for c, rule in rules.items()]
    return both.groupBy(*keys).agg(*aggs).select(old.columns)


# --- appends -----------------------------------------------------------------------------


def ingest_ledger(
    stream: DataFrame, ledger_path: str, quarantine_path: str, checkpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Append accepted lines to the ledger folder and rejected ones, with reason, to the quarantine."""
    checked = ledger_plans.validate_lines(stream)
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    q1 = _run(accepted.writeStream.format("parquet").option("path", ledger_path), f"{checkpoint}/accepted")
    q2 = _run(rejected.writeStream.format("parquet").option("path", quarantine_path), f"{checkpoint}/rejected")
    _await(q1, q2)
    spark = stream.sparkSession
    quarantine_schema = StructType(LEDGER_SCHEMA.fields + [StructField("reject_reason", StringType())])
    return _read_sink(spark, ledger_path, LEDGER_SCHEMA), _read_sink(spark, quarantine_path, quarantine_schema)


def append_new_lines(batch: DataFrame, out_path: str) -> None:
    """Append the distinct lines of ``batch`` that the ledger at ``out_path`` does not hold yet.

    Copies share their arrival time, so only lines that arrived on the same days are compared.
    Each use of ``batch`` reads its files anew, so their size tells how many parts to make, not a count.
    """
    spark = batch.sparkSession
    lines = ledger_plans.dedup_lines(batch, ledger_plans.lines_by_size(batch))
    if exists(spark, out_path):
        arrived = F.to_date("ingested_at")
        days = batch.select(arrived.alias("day")).distinct()
        stored = spark.read.schema(LEDGER_SCHEMA).parquet(out_path)
        stored = stored.join(F.broadcast(days), arrived.eqNullSafe(F.col("day")), "left_semi")
        lines = lines.join(stored, _on(lines, stored, LEDGER_COLUMNS), "left_anti")
    lines.write.mode("append").parquet(out_path)


def dedup_stream(stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Append the first arrival of each distinct line; later copies are dropped.

    A re-sent file may arrive at any later time, so each micro-batch is compared with the lines
    written before. A batch that is replayed after a restart finds its own lines there and adds
    only what is missing.
    """
    _await(_run(stream.writeStream.foreachBatch(lambda batch, _: append_new_lines(batch, out_path)), checkpoint))
    return _read_sink(stream.sparkSession, out_path, LEDGER_SCHEMA)


# --- upserts ------------------------------------------------------------------------------


HOURLY_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        StructField("lines", LongType()),
        StructField("net_revenue", DEC),
        StructField("gross_sales", DEC),
        StructField("buyers", LongType()),
    ]
)


def is_late_line(late_hours: int = LATE_HOURS) -> Column:
    """Undated, or ingested more than ``late_hours`` after the sale."""
    delay = ledger_plans.delay_micros()
    return F.col("invoice_ts").isNull() | (delay > late_hours * ledger_plans.MICROS_PER_HOUR)


def hourly_sales(
    stream: DataFrame, table: str, late_path: str, checkpoint: str, late_hours: int = LATE_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Hourly totals by time of sale; lines too late to count go to the late-lines folder."""
    spark = stream.sparkSession
    pairs_schema = StructType([StructField("hour_start", TimestampNTZType()), StructField("customer_id", LongType())])
    state = CommittedState(spark, table, f"{checkpoint}/merged", {"totals": HOURLY_SCHEMA, "pairs": pairs_schema}, "totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        rows = batch.withColumn("hour_start", hour_start("invoice_ts"))
        amount = line_amount()
        totals = rows.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(amount), F.lit(0)).cast(DEC).alias("net_revenue"),
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(DEC).alias("gross_sales"),
        )
        totals, pairs = _add_distinct_counts(state, totals, rows.select("hour_start", "customer_id"), ["hour_start"], "customer_id", "buyers")
        merged = _combine(state.read("totals"), totals, ["hour_start"],
                          {"lines": "sum", "net_revenue": "sum", "gross_sales": "sum", "buyers": "sum"})
        state.commit(batch_id, {"totals": merged, "pairs": pairs})

    counted = stream.where(~is_late_line(late_hours))
    late = stream.where(is_late_line(late_hours))
    q1 = _run(counted.writeStream.foreachBatch(merge), f"{checkpoint}/totals")
    q2 = _run(late.writeStream.format("parquet").option("path", late_path), f"{checkpoint}/late")
    _await(q1, q2)
    state.publish()
    return state.read("totals"), _read_sink(spark, late_path, LEDGER_SCHEMA)


DAILY_SCHEMA = StructType(
    [
        StructField("sale_date", DateType()),
        StructField("lines", LongType()),
        StructField("net_revenue", DEC),
        StructField("buyers", LongType()),
        StructField("last_ingested_at", TimestampNTZType()),
    ]
)


def daily_revenue_upsert(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Daily revenue by date of sale, updating only the dates each batch touches."""
    spark = stream.sparkSession
    pairs_schema = StructType([StructField("sale_date", DateType()), StructField("customer_id", LongType())])
    state = CommittedState(spark, table, f"{checkpoint}/merged", {"totals": DAILY_SCHEMA, "pairs": pairs_schema}, "totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        rows = batch.withColumn("sale_date", F.to_date("invoice_ts"))
        totals = rows.groupBy("sale_date").agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(line_amount()), F.lit(0)).cast(DEC).alias("net_revenue"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        totals, pairs = _add_distinct_counts(state, totals, rows.select("sale_date", "customer_id"), ["sale_date"], "customer_id", "buyers")
        merged = _combine(state.read("totals"), totals, ["sale_date"],
                          {"lines": "sum", "net_revenue": "sum", "buyers": "sum", "last_ingested_at": "max"})
        state.commit(batch_id, {"totals": merged, "pairs": pairs})

    _await(_run(stream.writeStream.foreachBatch(merge), f"{checkpoint}/daily"))
    state.publish()
    return state.read("totals")


TOTALS_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("first_purchase_ts", TimestampNTZType()),
        StructField("last_purchase_ts", TimestampNTZType()),
        StructField("lines", LongType()),
        StructField("invoices", LongType()),
        StructField("monetary", DEC),
        StructField("total_units", LongType()),
        StructField("last_ingested_at", TimestampNTZType()),
    ]
)
INVOICE_PAIRS_SCHEMA = StructType([StructField("customer_id", LongType()), StructField("invoice_no", StringType())])
TOTALS_RULES = {
    "first_purchase_ts": "min",
    "last_purchase_ts": "max",
    "lines": "sum",
    "invoices": "sum",
    "monetary": "sum",
    "total_units": "sum",
    "last_ingested_at": "max",
}


def _merge_customer_totals(state: CommittedState, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    sales = batch.where(prof.is_valid_sale())
    totals = sales.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_purchase_ts"),
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_amount()).cast(DEC).alias("monetary"),
        F.sum("quantity").cast(LongType()).alias("total_units"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    totals, pairs = _add_distinct_counts(state, totals, sales.select("customer_id", "invoice_no"), ["customer_id"], "invoice_no", "invoices")
    return _combine(state.read("totals"), totals, ["customer_id"], TOTALS_RULES), pairs


def customer_running_totals(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Per-customer running sales totals, current after every micro-batch."""
    spark = stream.sparkSession
    state = CommittedState(spark, table, f"{checkpoint}/merged", {"totals": TOTALS_SCHEMA, "pairs": INVOICE_PAIRS_SCHEMA}, "totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        merged, pairs = _merge_customer_totals(state, batch)
        state.commit(batch_id, {"totals": merged, "pairs": pairs})

    _await(_run(stream.writeStream.foreachBatch(merge), f"{checkpoint}/totals"))
    state.publish()
    return state.read("totals")


LATEST_SCHEMA = StructType([f for f in SHOPPER_UPDATES_SCHEMA.fields])
OPEN_SCHEMA = StructType([f for f in SHOPPER_UPDATES_SCHEMA.fields if f.name != "is_deleted"])


def shopper_upsert(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Apply the change feed to a customer table: upserts, deletes, and no going back in change order.

    The state keeps each customer's winning change, deletes included, so an
    older change arriving later cannot bring a closed account back.
    """
    spark = stream.sparkSession
    state = CommittedState(spark, table, f"{checkpoint}/merged", {"latest": LATEST_SCHEMA, "open": OPEN_SCHEMA}, "open")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        latest = shoppers.latest_versions(state.read("latest").unionByName(batch.select(state.read("latest").columns)))
        latest = latest.select(state.read("latest").columns).checkpoint(eager=True)
        open_rows = shoppers.normalise_contact(latest.where(~F.col("is_deleted"))).select(*shoppers.SHOPPER_COLUMNS)
        state.commit(batch_id, {"latest": latest, "open": open_rows})

    _await(_run(stream.writeStream.foreachBatch(merge), f"{checkpoint}/shoppers"))
    state.publish()
    return state.read("open")


BALANCE_SCHEMA = StructType(
    [StructField("customer_id", LongType()), StructField("net", DEC), StructField("alerted", BooleanType())]
)
ALERT_SCHEMA = StructType(
    [StructField("customer_id", LongType()), StructField("alerted_at", TimestampNTZType()), StructField("net_at_alert", DEC)]
)


def negative_balance_alerts(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """One alert the first time a known customer's running net, in arrival order, falls below zero.

    Each batch is reduced to one step per (customer, arrival time) before the
    running sum, so a customer with many lines per step costs one row. Steps
    are taken in arrival order, which the export delivers.
    """
    spark = stream.sparkSession
    state = CommittedState(spark, table, f"{checkpoint}/merged", {"balances": BALANCE_SCHEMA, "alerts": ALERT_SCHEMA}, "alerts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        steps = (
            batch.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "ingested_at")
            .agg(F.coalesce(F.sum(line_amount()), F.lit(0)).cast(DEC).alias("step"))
        )
        old = state.read("balances")
        running = Window.partitionBy("customer_id").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, 0)
        walked = steps.join(old, "customer_id", "left").select(
            "customer_id",
            "ingested_at",
            (F.coalesce(F.col("net"), F.lit(0)) + F.sum("step").over(running)).cast(DEC).alias("running_net"),
            F.coalesce(F.col("alerted"), F.lit(False)).alias("was_alerted"),
        )
        first_below = (
            walked.where(~F.col("was_alerted") & (F.col("running_net") < 0))
            .groupBy("customer_id")
            .agg(F.min(F.struct("ingested_at", "running_net")).alias("_a"))
            .select("customer_id", F.col("_a.ingested_at").alias("alerted_at"), F.col("_a.running_net").cast(DEC).alias("net_at_alert"))
        )
        batch_net = steps.groupBy("customer_id").agg(F.sum("step").cast(DEC).alias("net"))
        flagged = batch_net.join(first_below.select("customer_id", F.lit(True).alias("alerted")), "customer_id", "left")
        delta = flagged.select("customer_id", "net", F.coalesce("alerted", F.lit(False)).alias("alerted"))
        balances = _combine(old, delta, ["customer_id"], {"net": "sum", "alerted": "max"})
        alerts = state.read("alerts").unionByName(first_below)
        state.commit(batch_id, {"balances": balances, "alerts": alerts})

    _await(_run(stream.writeStream.foreachBatch(merge), f"{checkpoint}/alerts"))
    state.publish()
    return state.read("alerts")


METRICS_STATE_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("last_purchase_ts", TimestampNTZType()),
        StructField("frequency", LongType()),
        StructField("monetary", DEC),
        StructField("total_units", LongType()),
    ]
)
ANCHOR_SCHEMA = StructType([StructField("anchor_ts", TimestampNTZType())])


def profile_refresh(stream: DataFrame, table: str, view: str, checkpoint: str) -> DataFrame:
    """Refresh the stored profile and its segment view after every micro-batch.

    Scores are relative to all customers and to the anchor, so each refresh
    re-scores every customer; but it starts from per-customer totals kept as
    state rather than from all lines received. The profile table switches to
    the new version in one catalog update, so readers never see a partial one.
    """
    spark = stream.sparkSession
    parts = {
        "metrics": METRICS_STATE_SCHEMA,
        "pairs": INVOICE_PAIRS_SCHEMA,
        "anchor": ANCHOR_SCHEMA,
        "profile": prof.PROFILE_SCHEMA,
    }
    state = CommittedState(spark, table, f"{checkpoint}/merged", parts, "profile")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        sales = batch.where(prof.is_valid_sale())
        totals = sales.groupBy("customer_id").agg(
            F.max("invoice_ts").alias("last_purchase_ts"),
            F.sum(line_amount()).cast(DEC).alias("monetary"),
            F.sum("quantity").cast(LongType()).alias("total_units"),
        )
        totals, pairs = _add_distinct_counts(state, totals, sales.select("customer_id", "invoice_no"), ["customer_id"], "invoice_no", "frequency")
        metrics = _combine(state.read("metrics"), totals, ["customer_id"],
                           {"last_purchase_ts": "max", "frequency": "sum", "monetary": "sum", "total_units": "sum"})
        metrics = metrics.checkpoint(eager=True)
        anchor_row = state.read("anchor").unionByName(batch.agg(F.max("invoice_ts").alias("anchor_ts"))).agg(
            F.max("anchor_ts").alias("anchor_ts")
        )
        anchor_ts = anchor_row.first()["anchor_ts"]
        anchor = anchor_ts.date() if anchor_ts is not None else None
        scored = metrics.withColumn("recency", prof.day_diff("last_purchase_ts", prof.date_literal(anchor)).cast("int"))
        profile = _profile_from_metrics(scored)
        state.commit(batch_id, {"metrics": metrics, "pairs": pairs, "anchor": anchor_row, "profile": profile})

    _await(_run(stream.writeStream.foreachBatch(merge), f"{checkpoint}/profile"))
    state.publish()
    return publish_segment_view(spark, view, table)


def _profile_from_metrics(metrics: DataFrame) -> DataFrame:
    scored = prof.rfm_scores(metrics.select("customer_id", "last_purchase_ts", "recency", "frequency", "monetary", "total_units"))
    full = prof.with_rfm_code(prof.with_score_labels(scored)).withColumns(
        {"avg_order_value": prof.avg_order_value(), "projected_clv": prof.projected_clv()}
    )
    return full.select(prof.PROFILE_COLUMNS)
