"""Sales lines of both channels in one shape, and plain sales summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions.dates import add_months, ts_literal
from roastline.functions.parse import month_label
from roastline.operators.load import SALES_COLUMNS

UNIFIED_COLUMNS = ["channel", "buyer", "orderdate", "town", "country", "barcode", "price", "quantity",
                   "pay_type"]


def unified_lines(model: dict[str, DataFrame]) -> DataFrame:
    """Both channels' lines with a ``channel`` and ``buyer`` column.

    A freshly loaded model carries them as ``sales_lines`` (built in one pass
    over the feed); a model read back from a snapshot rebuilds them as a union
    of ``client_lines`` and ``lines_anonym``.
    """
    if "sales_lines" in model:
        return model["sales_lines"]
    return union_lines(model["client_lines"], model["lines_anonym"])


def union_lines(client_lines: DataFrame, lines_anonym: DataFrame) -> DataFrame:
    """Client and guest lines in one shape, with their stored ``order_month`` if they have it."""
    null = F.lit(None)
    month = [c for c in client_lines.columns if c == "order_month"]
    client = client_lines.select(
        F.lit("client").alias("channel"), F.col("username").alias("buyer"), "orderdate", "town",
        "country", "barcode", "price", "quantity", "pay_type", "pay_datetime",
        null.cast("string").alias("card_comp"), F.col("cardnum").alias("card_num"),
        null.cast("string").alias("card_holder"), null.cast("timestamp_ntz").alias("card_expir"), *month)
    guest = lines_anonym.select(
        F.lit("guest").alias("channel"), F.col("contact").alias("buyer"), "orderdate",
        F.col("dliv_town").alias("town"), F.col("dliv_country").alias("country"), "barcode", "price",
        "quantity", "pay_type", "pay_datetime", "card_comp", "card_num", "card_holder", "card_expir", *month)
    return client.unionByName(guest).select(*SALES_COLUMNS, *month)


def lines_between(model: dict[str, DataFrame], lo=None, hi=None, hi_inclusive: bool = True) -> DataFrame:
    """Lines with ``lo <= orderdate`` and ``orderdate <= hi`` (or ``< hi``); either bound may be omitted.

    When the lines carry the ``order_month`` partition column of a published
    snapshot, the same bounds are applied to it as well, so only the months
    of the window are read.
    """
    lines = unified_lines(model)
    od = F.col("orderdate")
    cond = F.lit(True)
    month_cond = F.lit(True)
    if lo is not None:
        cond = cond & (od >= ts_literal(lo))
        month_cond = month_cond & (F.col("order_month") >= F.lit(lo.strftime("%Y-%m")))
    if hi is not None:
        cond = cond & ((od <= ts_literal(hi)) if hi_inclusive else (od < ts_literal(hi)))
        month_cond = month_cond & (F.col("order_month") <= F.lit(hi.strftime("%Y-%m")))
    if "order_month" in lines.columns:
        cond = month_cond & cond
    return lines.where(cond)


def sales_lines_unified(model: dict[str, DataFrame]) -> DataFrame:
    """Every client and guest line, kept as loaded, in one shape."""
    return unified_lines(model).select(*UNIFIED_COLUMNS)


def _buyers() -> F.Column:
    # Usernames and guest contacts are counted as separate values.
    return F.count_distinct(F.col("channel"), F.col("buyer"))


def item_sales_totals(model: dict[str, DataFrame]) -> DataFrame:
    """Lifetime lines, units, income, buyers and first/last sale per item."""
    lines = unified_lines(model).where(F.col("barcode").isNotNull())
    return lines.groupBy("barcode").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("income"),
        _buyers().alias("n_buyers"),
        F.min("orderdate").alias("first_sale"),
        F.max("orderdate").alias("last_sale"),
    )


def country_monthly_sales(model: dict[str, DataFrame]) -> DataFrame:
    """Lines, units, income and buyers per delivery country and month."""
    lines = unified_lines(model).withColumn("month", month_label("orderdate"))
    return lines.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("income"),
        _buyers().alias("n_buyers"),
    )


def client_purchase_summary(model: dict[str, DataFrame]) -> DataFrame:
    """Orders, lines, units, spend and first/last order per registered client.

    Orders and lines are aggregated per username before they meet the client
    list, so a client with many orders never fans out a join.
    """
    clients = model["clients"].select("username").where(F.col("username").isNotNull()).distinct()
    orders = model["orders_clients"].groupBy("username").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"))
    lines = model["client_lines"].groupBy("username").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("spend"))
    out = clients.join(orders, "username", "left").join(lines, "username", "left")
    return out.select(
        "username",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"),
        "first_order", "last_order",
    )


def catalogue_distinct_counts(model: dict[str, DataFrame]) -> DataFrame:
    """Headline distinct counts: barcodes and countries sold per channel,
    varietals, origins and products."""
    lines = unified_lines(model)
    by_channel = lines.agg(
        F.count_distinct(F.when(F.col("channel") == "client", F.col("barcode"))).alias("client_barcodes"),
        F.count_distinct(F.when(F.col("channel") == "guest", F.col("barcode"))).alias("guest_barcodes"),
        F.count_distinct(F.when(F.col("channel") == "client", F.col("country"))).alias("client_countries"),
        F.count_distinct(F.when(F.col("channel") == "guest", F.col("country"))).alias("guest_countries"),
    )
    products = model["products"].agg(
        F.count_distinct("varietal").alias("varietals"),
        F.count_distinct("origin").alias("origins"),
        F.count_distinct("product").alias("products"),
    )
    def as_rows(wide: DataFrame) -> DataFrame:
        stack = ", ".join(f"'{m}', `{m}`" for m in wide.columns)
        return wide.selectExpr(f"stack({len(wide.columns)}, {stack}) as (measure, n)").select(
            "measure", F.col("n").cast("bigint").alias("n"))

    return as_rows(by_channel).unionByName(as_rows(products))


def client_cohorts(model: dict[str, DataFrame]) -> DataFrame:
    """How many clients who first ordered in a month (``cohort``) order again in each later month.

    Only months in which someone of the cohort ordered have a row; month 0
    holds the whole cohort. Undated orders are ignored.
    """
    month = F.year("orderdate") * 12 + F.month("orderdate")
    active = model["orders_clients"].where("orderdate is not null and username is not null").groupBy(
        "username", month.alias("_month")).agg(F.min("orderdate").alias("_date"))
    first = active.groupBy("username").agg(F.min("_date").alias("_first"), F.min("_month").alias("_start"))
    counts = active.join(first, "username").groupBy(
        month_label("_first").alias("cohort"), (F.col("_month") - F.col("_start")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_clients"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_clients"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "n_clients", (F.col("n_clients") / F.col("cohort_size")).alias("retention"))


def bought_together(model: dict[str, DataFrame]) -> DataFrame:
    """Pairs of items that share an order, in how many, and how far above chance (``lift``).

    An order is one buyer, time, town and country; lines that lack one of them
    or the barcode are left out. ``lift`` is the share of orders with both
    items over what it would be if they were bought independently.
    """
    order = ["channel", "buyer", "orderdate", "town", "country"]
    items = unified_lines(model).select(*order, "barcode").dropna().distinct()
    total = items.select(*order).distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    per_item = items.groupBy("barcode").agg(F.count(F.lit(1)).alias("n"))
    pairs = (items.withColumnRenamed("barcode", "barcode_a").join(items.withColumnRenamed("barcode", "barcode_b"), order)
             .where("barcode_a < barcode_b").groupBy("barcode_a", "barcode_b").agg(F.count(F.lit(1)).alias("n_orders")))
    out = (pairs.join(per_item.select(F.col("barcode").alias("barcode_a"), F.col("n").alias("n_a")), "barcode_a")
           .join(per_item.select(F.col("barcode").alias("barcode_b"), F.col("n").alias("n_b")), "barcode_b"))
    return out.select("barcode_a", "barcode_b", "n_orders", "n_a", "n_b",
                      (F.col("n_orders") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def item_demand_forecast(model: dict[str, DataFrame], start: datetime, quarters: int = 4) -> DataFrame:
    """Units that each catalogued item is expected to sell in the three months from ``start``.

    The forecast is the item's mean over the last ``quarters`` spans of three
    months, scaled by how all sales of the latest span compare with that mean.
    It reads no line dated ``start`` or later. An item without sales gets 0.
    """
    bounds = [add_months(start, -3 * i) for i in range(quarters + 1)]
    units = lines_between(model, bounds[-1], start, hi_inclusive=False).groupBy("barcode").agg(
        F.sum("quantity").alias("all"), F.sum(F.when(F.col("orderdate") >= ts_literal(bounds[1]), F.col("quantity"))).alias("latest"))
    trend = units.agg(F.sum("latest") * quarters / F.sum("all")).scalar()
    items = model["references"].where("barcode is not null").select("barcode").distinct()
    return items.join(units, "barcode", "left").select("barcode", F.greatest(
        F.lit(0.0), F.coalesce(F.col("all") / quarters * trend, F.lit(0.0))).alias("units_forecast"))
