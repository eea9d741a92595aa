"""Reports over a directory containing the landing files table."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.plans.landing import deliveries
from tallymark.sources.lake import Lake
from tallymark.sources.tables import LANDING_FILES


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and extra columns in each landing file."""
    return deliveries.header_drift(LANDING_FILES.read(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landing file."""
    return deliveries.infer_types(LANDING_FILES.read(spark, data_dir))


def csv_quarantine_load(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Load the billing landing files, quarantining lines that fail to parse."""
    return deliveries.load_billing(
        Lake.at(spark, base), LANDING_FILES.read(spark, data_dir)
    )
