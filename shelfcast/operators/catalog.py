"""The product catalogue: current variants with their product attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import category_name, clean_barcode, clean_sku, sku_key
from shelfcast.operators.cleaning import latest_record

VARIANT_ORDER = ("updated_at", "_airbyte_emitted_at", "_airbyte_variants_hashid")
PRODUCT_ORDER = ("updated_at", "_airbyte_emitted_at", "_airbyte_products_hashid")

CATALOG_COLUMNS = (
    "variant_id", "product_id", "sku", "sku_key", "barcode", "product_title", "category",
    "status", "price", "compare_at_price", "stock", "updated_at",
)


def current_variants(variants: DataFrame) -> DataFrame:
    """One row per variant id: latest update, then latest replication, then greatest hash."""
    cols = ["product_id", "sku", "barcode", "price", "compare_at_price", "inventory_quantity", "updated_at",
            "_airbyte_emitted_at", "_airbyte_variants_hashid"]
    return latest_record(variants, ["id"], list(VARIANT_ORDER), mode="row", columns=cols)


def current_products(products: DataFrame) -> DataFrame:
    """One row per product id; each column is its first non-null value, latest version first."""
    cols = ["title", "product_type", "status"]
    return latest_record(products, ["id"], list(PRODUCT_ORDER), mode="coalesce", columns=cols)


def product_catalog(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Current catalogue: one row per variant with a usable SKU key.

    Columns: variant_id, product_id, sku, sku_key, barcode, product_title,
    category, status, price, compare_at_price, stock, updated_at. A missing
    compare-at price takes the price; stock is clipped at 0.
    """
    v = current_variants(variants)
    p = current_products(products).select(
        F.col("id").alias("product_id"),
        F.col("title").alias("product_title"),
        category_name("product_type").alias("category"),
        "status",
    )
    stock = F.when(F.col("inventory_quantity").isNotNull(), F.greatest(F.col("inventory_quantity"), F.lit(0)))
    base = v.select(
        F.col("id").alias("variant_id"),
        "product_id",
        clean_sku("sku").alias("sku"),
        sku_key("sku").alias("sku_key"),
        clean_barcode("barcode").alias("barcode"),
        "price",
        F.coalesce("compare_at_price", "price").alias("compare_at_price"),
        stock.cast("bigint").alias("stock"),
        "updated_at",
    ).where(F.col("sku_key").isNotNull())
    return base.join(p, "product_id", "left").select(*CATALOG_COLUMNS)


def identifier_conflicts(catalog: DataFrame) -> DataFrame:
    """Barcodes carried by several SKU keys, and SKU keys with several barcodes, per status."""
    rows = catalog.where(F.col("barcode").isNotNull() & F.col("sku_key").isNotNull()).select(
        "status", "barcode", "sku_key").distinct()
    by_barcode = (
        rows.groupBy("status", "barcode").agg(F.count("sku_key").alias("n_other"))
        .where(F.col("n_other") > 1)
        .select("status", F.lit("barcode").alias("kind"), F.col("barcode").alias("identifier"), "n_other")
    )
    by_sku = (
        rows.groupBy("status", "sku_key").agg(F.count("barcode").alias("n_other"))
        .where(F.col("n_other") > 1)
        .select("status", F.lit("sku").alias("kind"), F.col("sku_key").alias("identifier"), "n_other")
    )
    return by_barcode.unionByName(by_sku)
