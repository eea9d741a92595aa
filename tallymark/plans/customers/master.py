"""Build one master record per customer id from the CRM, its change feed and billing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, struct, when

from tallymark.operators.reports import union_with_label
from tallymark.plans.customers.history import apply_crm_changes
from tallymark.plans.customers.identity import (
    ATTRIBUTE_COLUMNS,
    select_most_complete_records,
)
from tallymark.plans.quality.systems import CRM
from tallymark.sources.lake import Lake

MASTER_TABLE = "gold/customer_master"
MISSING_ID_TABLE = "gold/customers_without_id"


def build_master_records(crm: DataFrame, billing: DataFrame) -> DataFrame:
    """Merge cleaned CRM and billing records by id, filling missing CRM values from billing.

    ``filled_fields`` lists the fields taken from billing, and ``conflicting_fields`` lists those
    on which the two sources disagree.
    """
    crm, billing = (
        select_most_complete_records(df).select(
            "customer_id", struct(*ATTRIBUTE_COLUMNS).alias(source)
        )
        for source, df in (("crm", crm), ("billing", billing))
    )
    crm_record = col("crm")
    billing_record = col("billing")

    def concat_flagged_fields(conditions: dict[str, Column]) -> Column:
        return concat_ws(
            ",", *(when(condition, name) for name, condition in conditions.items())
        )

    fill_conditions = {
        name: crm_record[name].isNull() & billing_record[name].isNotNull()
        for name in ATTRIBUTE_COLUMNS
    }
    conflict_conditions = {
        name: crm_record[name] != billing_record[name] for name in ATTRIBUTE_COLUMNS
    }
    return crm.join(billing, "customer_id", "full").select(
        "customer_id",
        *(
            coalesce(crm_record[name], billing_record[name]).alias(name)
            for name in ATTRIBUTE_COLUMNS
        ),
        crm_record.isNotNull().alias("in_crm"),
        billing_record.isNotNull().alias("in_billing"),
        concat_flagged_fields(fill_conditions).alias("filled_fields"),
        concat_flagged_fields(conflict_conditions).alias("conflicting_fields"),
    )


def write_master(
    lake: Lake, crm: DataFrame, changes: DataFrame, billing: DataFrame
) -> DataFrame:
    """Rebuild the master table from raw rows and return it, quarantining rows without an id."""
    records = build_master_records(
        CRM.clean(apply_crm_changes(crm, changes)), CRM.clean(billing)
    )
    raw_records = union_with_label(
        "source", {"crm": crm, "changes": changes, "billing": billing}
    )
    missing_id_records = raw_records.filter(col("customer_id").isNull())
    master, _ = lake.replace_all(
        {MASTER_TABLE: records, MISSING_ID_TABLE: missing_id_records}
    )
    return master
