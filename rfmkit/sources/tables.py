"""Side tables: customer change feed, account exclusions, products and CLV scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rfmkit.sources.ledger import read_declared, table_path

SHOPPER_UPDATES_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("change_seq", LongType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("email", StringType()),
        StructField("country", StringType()),
        StructField("channel", StringType()),
        StructField("marketing_opt_in", BooleanType()),
        StructField("is_deleted", BooleanType()),
    ]
)

ACCOUNT_EXCLUSIONS_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("reason", StringType()),
        StructField("listed_at", TimestampNTZType()),
        StructField("expires_at", TimestampNTZType()),
    ]
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("category", StringType()),
        StructField("list_price", DecimalType(18, 4)),
        StructField("unit_cost", DecimalType(18, 4)),
        StructField("is_stock_item", BooleanType()),
        StructField("introduced_on", DateType()),
    ]
)

CLV_SCENARIOS_SCHEMA = StructType(
    [
        StructField("scenario_id", LongType()),
        StructField("scenario_name", StringType()),
        StructField("gross_margin", DecimalType(5, 4)),
        StructField("lifespan_years", DecimalType(6, 2)),
        StructField("churn_rate", DecimalType(5, 4)),
        StructField("dormant_days", IntegerType()),
    ]
)


def load_shopper_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "shopper_updates"), SHOPPER_UPDATES_SCHEMA, "shopper_updates")


def load_account_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(
        spark, table_path(tables_dir, "account_exclusions"), ACCOUNT_EXCLUSIONS_SCHEMA, "account_exclusions"
    )


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "products"), PRODUCTS_SCHEMA, "products")


def load_clv_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "clv_scenarios"), CLV_SCENARIOS_SCHEMA, "clv_scenarios")
