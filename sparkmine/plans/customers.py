"""Customer jobs over online-retail invoice lines: purchases that were cancelled, and the value of each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.operators.explore import number_rows
from sparkmine.operators.sequences import frequent_sequences, next_items
from sparkmine.session import work_dir
from sparkmine.sources.sinks import write_csv_export, write_table
from sparkmine.sources.tables import INVOICE_LINES, read_table
from sparkmine.sources.text import scan_csv_export

CANCELLED = "startswith(invoice_no, 'C')"
SCORE_LEVELS = 5


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each cancelled product with the customer's latest purchase of it before the cancellation.

    Purchases of equal time are told apart by the greatest ``invoice_no``. Without a match, or a customer, the purchase is
    missing. A customer's purchases of a product are searched day by day, with the last one of earlier days carried along,
    so that one busy customer is spread over many tasks.
    """
    keys = ["customer_id", "stock_code"]
    returned = lines.where(CANCELLED).groupBy("invoice_no", *keys, "invoice_date").agg(
        (-F.sum("quantity")).alias("returned_units")
    )
    bought = (
        lines.where(~F.expr(CANCELLED) & (F.col("quantity") > 0) & F.col("customer_id").isNotNull())
        .groupBy(*keys, "invoice_date")
        .agg(F.max("invoice_no").alias("purchase_no"))
        .select(*keys, "invoice_date", F.struct(F.col("invoice_date").alias("at"), F.col("purchase_no").alias("no")).alias("bought"))
    )
    events = (
        returned.where("customer_id IS NOT NULL")
        .unionByName(bought, allowMissingColumns=True)
        .withColumn("day", F.to_date("invoice_date"))
    )
    by_day = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*keys, "day").agg(F.max("bought").alias("last")).select(
        *keys, "day", F.max("last").over(by_day).alias("carried")
    )
    # At equal times the cancellation comes first, as it can only reverse an earlier purchase.
    within_day = Window.partitionBy(*keys, "day").orderBy("invoice_date", F.col("bought").isNotNull())
    earlier = F.max("bought").over(within_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (
        events.withColumn("earlier", earlier)
        .where("returned_units IS NOT NULL")
        .join(carried, [*keys, "day"])
        .withColumn("match", F.coalesce("earlier", "carried"))
    )
    columns = ["invoice_no", *keys, "invoice_date", "returned_units"]
    found = matched.select(*columns, F.col("match.no").alias("purchase_no"), F.col("match.at").alias("purchase_date"))
    return found.unionByName(returned.where("customer_id IS NULL").select(*columns), allowMissingColumns=True)


def cancelled_line_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every cancelled product and the purchase that it most likely reverses."""
    return match_cancellations(read_table(spark, root, "invoice_lines")).select(
        "invoice_no", "customer_id", "stock_code", "invoice_date", "returned_units", "purchase_no", "purchase_date"
    )


def score_customers(lines: DataFrame, path: str) -> DataFrame:
    """Recency, frequency and revenue of each customer, scored 1 to 5 by the share of customers that are worse.

    Cancellations and lines without a customer are left out. The figures are stored at ``path`` first, so that all scores
    follow from the same sums.
    """
    figures = lines.where(~F.expr(CANCELLED) & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.to_date(F.max("invoice_date")).alias("last_day"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )
    scored = figures.sparkSession.read.parquet(write_table(figures, path))
    count, latest = scored.agg(F.count("*"), F.max("last_day")).first()
    # A score is above k if k fifths of the customers are worse: if the value is above that of the last of these.
    places = [-(-count * level // SCORE_LEVELS) for level in range(1, SCORE_LEVELS)]
    for name, column in (("r_score", "last_day"), ("f_score", "invoices"), ("m_score", "revenue")):
        numbered = number_rows(scored.select(column), [F.col(column)], "place", "bigint")
        cuts = {place: value for value, place in numbered.where(F.col("place").isin(places)).collect()}
        score = F.lit(1)
        for place in places:
            score = score + (F.col(column) > F.lit(cuts.get(place))).cast("int")
        scored = scored.withColumn(name, score)
    return scored.select(
        "customer_id", F.date_diff(F.lit(latest), "last_day").alias("recency_days"), "invoices", "revenue", "r_score", "f_score", "m_score"
    )


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Whole customer-value job: export the invoice lines as CSV and score the customers from that export alone."""
    run = work_dir(spark, "customer_scores")
    export = write_csv_export(read_table(spark, root, "invoice_lines"), f"{run}/export")
    return score_customers(scan_csv_export(spark, export, INVOICE_LINES), f"{run}/figures")


def customer_next_purchases(spark: SparkSession, root: str, min_support: float = 0.2) -> DataFrame:
    """Products that at least a fifth of the customers buy one after another, on later visits."""
    bought = read_table(spark, root, "invoice_lines").where(~F.expr(CANCELLED) & F.col("customer_id").isNotNull())
    purchases = bought.select(F.col("customer_id").alias("customer"), F.col("stock_code").alias("item"), F.col("invoice_date").alias("time"))
    patterns = frequent_sequences(purchases, min_support, work_dir(spark, "customer_next_purchases"))
    return next_items(patterns).withColumnRenamed("next_item", "next_code")
