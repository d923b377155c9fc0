"""Source table names, the reporting timestamp and helpers shared by the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from terrace.customers import CUSTOMERS
from terrace.operators.cleanse import clean
from terrace.plans.silver import reload_from_extract
from terrace.plans.warehouse import Warehouse
from terrace.sources.filesystem import ScratchDirectory
from terrace.spec import TableSpec

RUN_TIME = datetime(2026, 9, 13)
AS_OF = RUN_TIME.date()

EXTRACT = "customer_extract"
INCREMENT = "customer_increment"
UPSERTS = "customer_upserts"
CHANGES = "customer_cdc"
REFRESH = "customer_refresh"
CSV_LINES = "customer_csv"
RUN_AUDIT = "run_audit"
MATCH_REVIEWS = "match_reviews"


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_cleaned_extract(
    spark: SparkSession, data_dir: str, table_name: str = EXTRACT
) -> DataFrame:
    """Read a full extract and apply Silver cleansing without writing the result."""
    return clean(load(spark, data_dir, table_name), CUSTOMERS)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts for the lifetime of the Spark application."""
    return Warehouse(ScratchDirectory(spark).location)


def create_warehouse_with_silver(
    spark: SparkSession, data_dir: str, spec: TableSpec = CUSTOMERS
) -> Warehouse:
    """Create a warehouse with the initial load as version 0 of its versioned Silver table."""
    warehouse = create_temp_warehouse(spark)
    reload_from_extract(
        spark, get_table_path(data_dir, EXTRACT), warehouse.versioned_silver, spec
    )
    return warehouse
