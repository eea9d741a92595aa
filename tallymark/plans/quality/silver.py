"""Silver layer: parse dates and numbers in bronze rows and replace placeholders with null."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, regexp_replace

from tallymark.functions.arithmetic import percentage
from tallymark.functions.columns import explode_records
from tallymark.operators.reports import union_by_name
from tallymark.plans.quality.systems import SYSTEMS, System
from tallymark.session import run_in_parallel
from tallymark.sources.lake import Lake

logger = logging.getLogger(__name__)


def standardize(lake: Lake, systems: Sequence[System] = SYSTEMS) -> DataFrame:
    """Overwrite each system's silver table from bronze, and report schema drift and null counts.

    Schema drift is logged before cleaning and does not fail the job.
    """

    def standardize_system(system: System) -> DataFrame:
        bronze_df = lake.read(f"bronze/{system.name}")
        drift = system.drift(bronze_df)
        if drift.detected:
            logger.warning(
                "%s drifted: missing %s, extra %s",
                system.name,
                drift.missing,
                drift.extra,
            )
        silver_df = lake.replace(f"silver/{system.name}", system.clean(bronze_df))
        null_counts = (count_if(col(name).isNull()) for name in system.rules)
        return silver_df.agg(
            lit(system.name).alias("dataset"),
            lit(",".join(drift.expected)).alias("expected_columns"),
            lit(",".join(drift.actual)).alias("actual_columns"),
            lit(",".join(drift.missing)).alias("missing_columns"),
            lit(",".join(drift.extra)).alias("extra_columns"),
            lit(drift.detected).alias("drift_detected"),
            count("*").alias("silver_rows"),
            sum(null_counts, lit(0)).alias("null_cells"),
        )

    return union_by_name(run_in_parallel(lake.spark, standardize_system, systems))


def completeness(system: System, raw_df: DataFrame) -> DataFrame:
    """Count nulls in each expected column before and after cleaning, in a single pass."""
    cleaned_cols = (system.rules.get(name, col)(name) for name in system.expected)
    counts = raw_df.agg(
        count("*").alias("rows"),
        array(*map(count, system.expected)).alias("raw"),
        array(*map(count, cleaned_cols)).alias("clean"),
    )
    return counts.select(
        explode_records(
            {
                "dataset": system.name,
                "column_name": name,
                "row_count": counts.rows,
                "raw_nulls": counts.rows - counts.raw[index],
                "clean_nulls": counts.rows - counts.clean[index],
                "complete_pct": percentage(counts.clean[index], counts.rows),
            }
            for index, name in enumerate(system.expected)
        )
    )


def profile_rejected_values(
    system: System, raw_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count values that cleaning sets to null, by column and ``shape`` (digits masked as 9).

    A frequent pattern indicates a format that should be fixed in the source system.
    """
    values = raw_df.select(
        explode_records(
            {
                "column_name": name,
                "value": col(name),
                "lost": system.rules[name](name).isNull(),
            }
            for name in columns
        )
    )
    return (
        values.filter(col("lost") & col("value").isNotNull())
        .groupBy("column_name", regexp_replace("value", r"\d", "9").alias("shape"))
        .agg(count("*").alias("row_count"), F.min("value").alias("example"))
    )
