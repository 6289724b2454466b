"""Current price lists of shops, from the merged product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.operators.keyed import running_sum
from kelpflow.session import run_folder
from kelpflow.sinks.tables import read_current, replace_table
from kelpflow.streaming.jobs import product_catalog_merged

ON_SALE = 1
LIST_COLUMNS = ["shopId", "id", "name", "categoryId", "price", "category_products", "cheaper_products"]


def price_lists(catalog: DataFrame) -> DataFrame:
    """Products on sale that have a shop and a price, with their number in the category and how many there cost less.

    Products without a category form one together. Products are counted per category and price first, so positions come
    from a table of prices, and a large category is split over ranges of them.
    """
    category = {"_none": F.col("categoryId").isNull(), "_category": F.coalesce("categoryId", F.lit(0))}
    offered = catalog.where((F.col("status") == ON_SALE) & F.col("shopId").isNotNull() & F.col("price").isNotNull()).withColumns(category)
    priced = offered.groupBy(*category, "price").agg(F.count("*").alias("n"))
    totals = priced.groupBy(*category).agg(F.sum("n").alias("category_products"))
    places = running_sum(priced, list(category), ["price"], "n", "up_to").withColumn("cheaper_products", F.col("up_to") - F.col("n"))
    return offered.join(places.join(totals, list(category)), [*category, "price"]).select(*LIST_COLUMNS)


def publish_price_lists(spark: SparkSession, lists: DataFrame, store: str) -> None:
    """Write one list per shop, a folder ``shopId=<id>`` each. Readers see the old lists until all new ones are complete."""
    replace_table(spark, store, lists, ["shopId"])


def read_price_lists(spark: SparkSession, store: str) -> DataFrame | None:
    """The lists published last, or None before the first."""
    lists = read_current(spark, store)
    return None if lists is None else lists.withColumn("shopId", F.col("shopId").cast("long")).select(*LIST_COLUMNS)


def shop_price_lists(spark: SparkSession, base: str) -> DataFrame:
    """Publish every shop's price list and return them all."""
    store = run_folder(spark, "price_lists")
    publish_price_lists(spark, price_lists(product_catalog_merged(spark, base)), store)
    return read_price_lists(spark, store)
