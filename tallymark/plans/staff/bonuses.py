"""Compute bonuses for eligible employees and export the complete records as CSV and Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from tallymark.sources.csv_files import read_csv, write_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import EMPLOYEES

BONUS_TABLE = "staff/bonuses"
BONUS_CSV = "staff/bonuses_csv"

PAYROLL_COLUMNS = ("id", "name", "age", "salary")


@dataclass(frozen=True)
class BonusScheme:
    """Bonus rules: the age threshold, the bonus rate and the tag added to output rows."""

    older_than: int = 25
    rate: float = 0.1
    tag: str = "staff"

    def eligible(self, employees: DataFrame) -> DataFrame:
        """Return employees above the age threshold, excluding those with a null age."""
        return employees.filter(col("age") > self.older_than)

    def awards(self, employees: DataFrame) -> DataFrame:
        """Compute bonuses for eligible employees, including those with incomplete records."""
        return (
            self.eligible(employees.select(*PAYROLL_COLUMNS))
            .withColumns(
                {"bonus": col("salary") * self.rate, "constant_col": lit(self.tag)}
            )
            .withColumnRenamed("salary", "emp_salary")
        )


DEFAULT_SCHEME = BonusScheme()


def export_bonuses(
    lake: Lake, path: str, scheme: BonusScheme = DEFAULT_SCHEME, multiline: bool = True
) -> DataFrame:
    """Overwrite the bonus table and CSV export from employee CSV files and return the written rows.

    ``reported_rows`` is the eligible row count before incomplete records are dropped. It is
    collected by an ``Observation`` during the write, so the input is read only once.
    """
    employees = read_csv(lake.spark, path, EMPLOYEES.types, multiline)
    observation = Observation()
    bonuses = scheme.awards(employees).observe(observation, count("*").alias("rows"))
    exported = lake.replace(BONUS_TABLE, bonuses.dropna())
    write_csv(exported, lake.path(BONUS_CSV), header=False)
    return exported.withColumn(
        "reported_rows", lit(observation.get["rows"]).cast("bigint")
    )
