"""CRM identity resolution: deduplicate rows by id and cluster ids that share an email address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, lower, trim, when

from tallymark.functions.preference import prefer_latest, preferred_row, smallest
from tallymark.operators.components import connected_components, build_shared_key_edges

ATTRIBUTE_COLUMNS = ("name", "email", "signup_date", "city")


def select_most_complete_records(crm: DataFrame) -> DataFrame:
    """Keep one cleaned row per customer id, preferring the fewest nulls, then the latest signup."""
    null_count = sum(col(name).isNull().cast("int") for name in ATTRIBUTE_COLUMNS)
    best_record = preferred_row(
        ATTRIBUTE_COLUMNS,
        null_count,
        prefer_latest("signup_date"),
        *map(smallest, ATTRIBUTE_COLUMNS)
    )
    return (
        crm.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(best_record.alias("best"), count("*").alias("source_rows"))
        .select("customer_id", "best.*", "source_rows")
    )


def mailbox() -> Column:
    """Return the email trimmed and lowercased for matching, or null if it has no @."""
    return when(col("email").contains("@"), lower(trim("email")))


def cluster_by_email(crm: DataFrame) -> DataFrame:
    """Assign each customer id to a cluster of ids transitively linked by shared emails."""
    customer_emails = crm.dropna(subset="customer_id").select(
        col("customer_id").alias("id"), mailbox().alias("mailbox")
    )
    clusters = connected_components(
        build_shared_key_edges(customer_emails, "id", "mailbox")
    )
    return (
        customer_emails.select("id")
        .distinct()
        .join(clusters, "id", "left")
        .select(
            col("id").alias("customer_id"),
            coalesce("cluster_id", "id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
