"""Reading the typed landing tables.

Landing tables are stored one per ``<name>.parquet`` (or a folder of files
with that name) under a tables directory.  They are read with their declared
schema, so no inference pass runs and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema_name: str | None = None) -> DataFrame:
    """Read one table under ``tables_dir`` with the schema of ``schema_name`` (or ``name``)."""
    schema = TABLE_SCHEMAS.get(schema_name or name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_landing(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three landing tables by name."""
    return {
        n: read_table(spark, tables_dir, n)
        for n in ("customer_landing", "accelerometer_landing", "step_trainer_landing")
    }


def read_customer_delivery(spark: SparkSession, tables_dir: str, name: str = "customer_landing_delta") -> DataFrame:
    """A later customer delivery, with the customer schema."""
    return read_table(spark, tables_dir, name, schema_name="customer_landing")
