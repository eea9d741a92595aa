"""Queries for inspecting each bonus pipeline step, over a directory containing the staff export."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators.cleaning import blanks_to_null
from tallymark.plans.staff.bonuses import DEFAULT_SCHEME, PAYROLL_COLUMNS
from tallymark.sources.tables import EMPLOYEES


def staff_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff export with its source schema."""
    return EMPLOYEES.read_as_stored(spark, data_dir)


def payroll_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staff export columns that payroll is allowed to access."""
    return EMPLOYEES.read(spark, data_dir).select(*PAYROLL_COLUMNS)


def eligible_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns for employees who meet the bonus age requirement."""
    return DEFAULT_SCHEME.eligible(EMPLOYEES.read(spark, data_dir))


def bonus_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tagged bonus rows, including incomplete records that the bonus export drops."""
    return DEFAULT_SCHEME.awards(EMPLOYEES.read(spark, data_dir))


def complete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee records with no null or blank values."""
    return blanks_to_null(EMPLOYEES.read(spark, data_dir)).dropna()
