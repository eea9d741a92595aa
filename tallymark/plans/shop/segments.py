"""Web shop customer segmentation: spend quartiles, cohort retention and RFM clustering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log1p,
    month,
    year,
)

from tallymark.functions.arithmetic import money_sum
from tallymark.functions.columns import month_start
from tallymark.operators.kmeans import refine_clusters, standardize
from tallymark.operators.ranking import with_ranks, with_row_numbers
from tallymark.plans.shop.orders import aggregate_customer_spend
from tallymark.sources.scratch import materialize


def compute_spend_quartiles(cleaned_orders: DataFrame) -> DataFrame:
    """Compute each customer's total spend and quartile (1 is lowest). Ties share a quartile."""
    spend = aggregate_customer_spend(cleaned_orders.dropna(subset="customer"))
    ranked = with_ranks(spend, "total_spend", descending=False)
    return ranked.select(
        *spend.columns,
        (1 + _quantile_bucket("rank", ranked, 4)).alias("spend_quartile"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month.

    Both windows have at most one row per month in each partition, regardless of order volume.
    """
    customer_months = (
        orders.select("customer", month_start("order_date").alias("month"))
        .dropna()
        .distinct()
    )
    months_since = _month_number("month") - _month_number("cohort_month")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _month_number(date_column: str) -> Column:
    return 12 * year(date_column) + month(date_column)


def compute_rfm(cleaned_orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, as of the latest order overall."""
    customer_metrics = materialize(
        cleaned_orders.dropna(subset=["customer", "order_date"])
        .groupBy("customer")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            money_sum("total_amount").alias("total_spend"),
        )
    )
    recency = datediff(customer_metrics.agg(F.max("last_order")).scalar(), "last_order")
    return customer_metrics.select(
        "customer", recency.alias("recency_days"), "order_count", "total_spend"
    )


def cluster_customers(cleaned_orders: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the :func:`compute_rfm` metrics with a k-means ``cluster`` label for each customer.

    Features are log-transformed so that bulk buyers don't end up in singleton clusters.
    Clusters are initialized from equal-sized recency buckets.
    """
    rfm = compute_rfm(cleaned_orders)
    feature_columns = [name for name in rfm.columns if name != "customer"]
    scaled = standardize(
        rfm, [log1p(greatest(name, lit(0))) for name in feature_columns]
    )
    features = {f"scaled_{name}": value for name, value in zip(feature_columns, scaled)}
    ranked = with_row_numbers(rfm, [col("recency_days"), col("customer")], "place")
    initial_cluster = _quantile_bucket("place", rfm, num_clusters)
    points = materialize(ranked.withColumns({**features, "start": initial_cluster}))
    cluster = refine_clusters(points, list(features), col("start"), num_clusters)
    return points.select(*rfm.columns, cluster.alias("cluster"))


def _quantile_bucket(rank_column: str, df: DataFrame, num_buckets: int) -> Column:
    """Map a row's rank within ``df`` to one of ``num_buckets`` zero-based quantile buckets."""
    row_count = df.agg(count("*")).scalar()
    return floor(num_buckets * (col(rank_column) - 1) / row_count).cast("int")
