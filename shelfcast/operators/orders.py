"""Shop orders and order lines: current versions, denormalisation, flags and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.lookup import spread_lookup
from shelfcast.functions.text import sku_key
from shelfcast.operators.cleaning import latest_record

ORDER_ORDER = ("updated_at", "_airbyte_emitted_at", "_airbyte_orders_hashid")

# Payment gateways kept by name; anything else is 'other', missing is 'unknown'.
KNOWN_GATEWAYS = ("shopify_payments", "paypal", "klarna")


def latest_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version per order id (latest update, then replication time, then hash)."""
    columns = columns or [c for c in orders.columns if c != "id"]
    for c in ORDER_ORDER:
        if c not in columns:
            columns = [*columns, c]
    return latest_record(orders, ["id"], list(ORDER_ORDER), mode="row", columns=columns)


# Copies of an order line share these two hashes (and every other column).
LINE_COPY_KEY = ["_airbyte_orders_hashid", "_airbyte_line_items_hashid"]


def current_lines(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Lines of the current order versions, one per line hash id.

    ``current`` is :func:`latest_orders` output; the join is on the version
    hash, which no order or line dominates, so it partitions evenly.
    """
    versions = current.select(F.col("_airbyte_orders_hashid"), F.col("id").alias("order_id"))
    return unique_lines(lines).join(versions, "_airbyte_orders_hashid")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Order lines without copies, clustered by their order version hash.

    Copies of a line agree in every column, its order hash included, so they
    are dropped per (order hash, line hash) after one shuffle by order hash.
    That shuffle also serves the join to the orders on the same hash, so the
    order lines cross the network once.
    """
    return lines.repartition("_airbyte_orders_hashid").dropDuplicates(LINE_COPY_KEY)


def denormalize_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per line id of the current order version with child lists folded in.

    Discount, tax and property lists are reduced in place with array functions,
    so several child entries never multiply a line and nothing is exploded.
    """
    cur = latest_orders(orders, ["created_at", "cancelled_at", "currency", "source_name", "customer_locale"])
    cl = current_lines(lines, cur)
    disc = F.aggregate(F.coalesce(F.col("discount_allocations"), F.array()), F.lit(0.0),
                       lambda acc, d: acc + F.coalesce(d["amount"], F.lit(0.0)))
    tax = F.coalesce(F.col("tax_lines"), F.array())
    tax_rate = F.when(F.size(tax) > 0, F.aggregate(tax, F.lit(0.0), lambda a, t: a + F.coalesce(t["rate"], F.lit(0.0))))
    tax_sum = F.when(F.size(tax) > 0, F.aggregate(tax, F.lit(0.0), lambda a, t: a + F.coalesce(t["price"], F.lit(0.0))))
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("properties"), F.array()), lambda p: p["name"]),
        lambda n: n.isNotNull())))
    info = cur.select(
        F.col("_airbyte_orders_hashid"), "created_at", "currency", "source_name", "customer_locale",
        F.col("cancelled_at").isNotNull().alias("cancelled"),
    )
    out = cl.select(
        F.col("id").alias("line_id"), "order_id", "_airbyte_orders_hashid", "_airbyte_line_items_hashid",
        "sku", "variant_id", "product_id",
        "quantity", "price", "total_discount",
        disc.alias("discount_sum"), tax_rate.alias("tax_rate"), tax_sum.alias("tax_sum"),
        names.alias("property_names"),
    )
    # one row per line id: a line id belongs to a single order version here
    out = latest_record(out, ["line_id"], ["_airbyte_orders_hashid", "_airbyte_line_items_hashid"], mode="row")
    return out.join(info, "_airbyte_orders_hashid").drop("_airbyte_orders_hashid", "_airbyte_line_items_hashid")


DENORMALIZED_COLUMNS = (
    "line_id", "order_id", "sku", "variant_id", "quantity", "price", "discount_sum", "tax_rate", "tax_sum",
    "property_names", "created_at", "currency", "source_name", "customer_locale", "cancelled",
)


def backfill_keys(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill a missing SKU key through the variant id, then missing ids through the SKU key.

    0 and null both mean missing; present values are never replaced. Bestsellers, and
    lines without a key, hold many of the rows, so both lookups deal them out.
    """
    ls = lines.dropDuplicates(["_airbyte_line_items_hashid"]).select(
        F.col("_airbyte_line_items_hashid").alias("line_hashid"),
        sku_key("sku").alias("own_key"),
        F.nullif(F.col("variant_id"), F.lit(0)).alias("variant_id"),
        F.nullif(F.col("product_id"), F.lit(0)).alias("product_id"),
    )
    by_variant = catalog.select(F.col("variant_id").alias("_vid"), F.col("sku_key").alias("_vkey"))
    step1 = spread_lookup(ls, by_variant, F.col("variant_id"), "_vid", "line_hashid").select(
        "line_hashid", F.coalesce("own_key", "_vkey").alias("sku_key"), "variant_id", "product_id")
    # a SKU key may (rarely) map to several variants; take one deterministic row
    by_key = latest_record(
        catalog.select("sku_key", "variant_id", "product_id"), ["sku_key"],
        [F.col("variant_id") * -1], mode="row",
    ).select(F.col("sku_key").alias("_skey"), F.col("variant_id").alias("_kvid"), F.col("product_id").alias("_kpid"))
    return spread_lookup(step1, by_key, F.col("sku_key"), "_skey", "line_hashid").select(
        "line_hashid", "sku_key",
        F.coalesce("variant_id", "_kvid").alias("variant_id"),
        F.coalesce("product_id", "_kpid").alias("product_id"),
    )


def order_flags(orders: DataFrame) -> DataFrame:
    """Boolean flags and recoded fields per current order."""
    cur = latest_orders(orders, ["currency", "cancelled_at", "source_name", "tags", "customer_orders_count",
                                 "customer_locale", "gateway"])
    tags = F.lower(F.coalesce(F.col("tags"), F.lit("")))
    gw = F.col("gateway")
    locale = F.lower(F.substring(F.trim(F.col("customer_locale")), 1, 2))
    return cur.select(
        F.col("id").alias("order_id"),
        F.coalesce(F.col("currency") == "EUR", F.lit(False)).alias("is_eur"),
        F.col("cancelled_at").isNotNull().alias("cancelled"),
        F.coalesce(F.col("source_name") == "web", F.lit(False)).alias("web"),
        (tags.contains("vorbestellung") | tags.contains("preorder")).alias("preorder"),
        F.coalesce(F.col("customer_orders_count") <= 1, F.lit(True)).alias("new_customer"),
        F.when(locale != "", locale).alias("locale2"),
        F.when(gw.isNull() | (F.trim(gw) == ""), F.lit("unknown"))
        .when(gw.isin(*KNOWN_GATEWAYS), gw).otherwise(F.lit("other")).alias("gateway_group"),
    )


def _minutes(end: str, start: str):
    # the raw times carry no zone; the session zone is UTC, so the cast reads them as UTC
    micros = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
    return micros / F.lit(60_000_000.0)


def order_durations(orders: DataFrame) -> DataFrame:
    """Minutes from creation to processing and to closing per current order."""
    cur = latest_orders(orders, ["created_at", "processed_at", "closed_at"])
    return cur.select(
        F.col("id").alias("order_id"),
        _minutes("processed_at", "created_at").alias("minutes_to_process"),
        _minutes("closed_at", "created_at").alias("minutes_to_close"),
    )


def locale2(c: str = "customer_locale"):
    loc = F.lower(F.substring(F.trim(F.col(c)), 1, 2))
    return F.when(loc != "", loc)


def impute_group_mode(df: DataFrame, value: str, by: str) -> DataFrame:
    """Most common present ``value`` per ``by`` group; a tie or an empty group gives 0.

    Counts are aggregated per (group, value) first, so the ranking window runs
    over distinct rates per group, not over lines.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(by)
    top = counts.select(by, value, "_n", F.max("_n").over(w).alias("_top"))
    modes = (
        top.where(F.col("_n") == F.col("_top"))
        .groupBy(by).agg(F.count("*").alias("_ties"), F.first(value).alias("_v"))
        .select(by, F.when(F.col("_ties") == 1, F.col("_v")).otherwise(F.lit(0.0)).alias("_mode"))
    )
    groups = df.select(by).distinct()
    return groups.join(modes, groups[by].eqNullSafe(modes[by]), "left").select(
        groups[by], F.coalesce(F.col("_mode"), F.lit(0.0)).alias("mode"))


def impute_tax_rate(denorm: DataFrame) -> DataFrame:
    """Fill a missing tax rate with the locale's most common rate, then the included tax."""
    d = denorm.select("line_id", "price", "quantity", "tax_rate", locale2().alias("locale2"))
    modes = impute_group_mode(d, "tax_rate", "locale2").withColumn("locale2", F.coalesce("locale2", F.lit("")))
    gross = F.col("price") * F.col("quantity")
    joined = spread_lookup(d, modes, F.coalesce("locale2", F.lit("")), "locale2", "line_id")
    rate = F.coalesce(F.col("tax_rate"), F.col("mode"), F.lit(0.0))
    return joined.select(
        "line_id", "locale2", rate.alias("rate"), F.col("tax_rate").isNull().alias("imputed"),
        (gross - F.try_divide(gross, F.lit(1.0) + rate)).alias("included_tax"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def discount_rates(denorm: DataFrame, orders: DataFrame) -> DataFrame:
    """Line, order and current discount rates; undefined ratios are 0."""
    cur = latest_orders(orders, ["total_discounts", "current_total_price"]).select(
        F.col("id").alias("order_id"), "total_discounts", "current_total_price")
    gross = F.col("price") * F.col("quantity")
    w = Window.partitionBy("order_id")
    d = denorm.select("line_id", "order_id", "discount_sum", gross.alias("_gross"))
    d = d.select("*", F.sum("_gross").over(w).alias("_order_gross"))
    j = d.join(cur, "order_id", "left")
    return j.select(
        "line_id",
        _ratio(F.col("discount_sum"), F.col("_gross")).alias("line_rate"),
        _ratio(F.col("total_discounts"), F.col("_order_gross")).alias("order_rate"),
        _ratio(F.col("total_discounts"), F.col("current_total_price") + F.col("total_discounts")).alias("current_rate"),
    )


def shop_daily_sales(lines: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per SKU key and UTC day: units, line count, cancelled share, net units and means.

    Lines whose own SKU is unusable are keyed through their variant id. To keep
    a dominant variant from landing in one task, lines are first reduced to
    partial sums per (own key or variant id, day); only those partials meet
    the catalogue, and a second aggregate merges them per key and day.
    """
    cur = latest_orders(orders, ["created_at", "cancelled_at", "test"]).where(
        ~F.coalesce(F.col("test"), F.lit(False)) & F.col("created_at").isNotNull()
    ).select(
        "_airbyte_orders_hashid",
        F.to_date("created_at").alias("day"),
        F.col("cancelled_at").isNotNull().cast("long").alias("_cancel"),
    )
    ls = lines.select(
        "_airbyte_orders_hashid", "_airbyte_line_items_hashid", sku_key("sku").alias("_own"),
        F.nullif(F.col("variant_id"), F.lit(0)).alias("_vid"), "quantity", "price", "total_discount")
    j = unique_lines(ls).join(cur, "_airbyte_orders_hashid")
    partial = j.groupBy("_own", F.when(F.col("_own").isNull(), F.col("_vid")).alias("_vid"), "day").agg(
        F.sum("quantity").alias("units"),
        F.count("*").alias("lines"),
        F.sum("_cancel").alias("cancelled_lines"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum("total_discount").alias("disc_sum"),
        F.count("total_discount").alias("disc_n"),
    )
    keys = catalog.select(F.col("variant_id").alias("_cvid"), F.col("sku_key").alias("_ckey"))
    keyed = partial.join(keys, partial._vid == keys._cvid, "left").select(
        F.coalesce("_own", "_ckey").alias("sku_key"), "day", "units", "lines", "cancelled_lines",
        "price_sum", "price_n", "disc_sum", "disc_n").where(F.col("sku_key").isNotNull())
    agg = keyed.groupBy("sku_key", "day").agg(
        F.sum("units").alias("units"),
        F.sum("lines").alias("lines"),
        F.sum("cancelled_lines").alias("_cl"),
        F.sum("price_sum").alias("_ps"), F.sum("price_n").alias("_pn"),
        F.sum("disc_sum").alias("_ds"), F.sum("disc_n").alias("_dn"),
    )
    share = F.col("_cl") / F.col("lines")
    return agg.select(
        "sku_key", "day", "units", "lines",
        share.alias("cancelled_share"),
        (F.col("units") * (F.lit(1.0) - share)).alias("net_units"),
        F.try_divide(F.col("_ps"), F.col("_pn")).alias("mean_price"),
        F.try_divide(F.col("_ds"), F.col("_dn")).alias("mean_discount"),
    )
