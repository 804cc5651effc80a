"""Suppliers, costs, stock and restocking orders.

The per-provider routines of the original procedures (one provider per call,
one query per supplied item) are expressed as set-based jobs over all
providers at once; ``taxid`` narrows them to one provider.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions.dates import add_months, as_timestamp, ts_literal
from roastline.functions.parse import month_label
from roastline.operators.common import rank_within_key
from roastline.operators.load import conform, with_defaults

SECONDS_PER_DAY = 86400


def delivery_days() -> Column:
    """Delivery date minus order date in fractional days (may be negative)."""
    return F.timestamp_diff("SECOND", F.col("orderdate"), F.col("deldate")).cast("double") / SECONDS_PER_DAY


def _narrow(df: DataFrame, taxid: str | None) -> DataFrame:
    return df if taxid is None else df.where(F.col("taxid") == F.lit(taxid))


def low_stock_items(model: dict[str, DataFrame]) -> DataFrame:
    """Items whose current stock is strictly below their minimum (NULL never qualifies)."""
    return model["references"].where(F.col("cur_stock") < F.col("min_stock")).select(
        "barcode", "cur_stock", "min_stock", "max_stock").distinct()


def item_providers(model: dict[str, DataFrame]) -> DataFrame:
    """Who supplies each item and at what cost."""
    providers = model["providers"].select("taxid", "name", "country")
    return model["supply_lines"].join(providers, "taxid").select(
        "barcode", "taxid", "name", "country", "cost").distinct()


def item_cost_range(model: dict[str, DataFrame]) -> DataFrame:
    """Lowest and highest supply cost and number of providers per item."""
    return model["supply_lines"].groupBy("barcode").agg(
        F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost"),
        F.count_distinct("taxid").alias("n_providers"))


def replacement_delivery_days(model: dict[str, DataFrame]) -> DataFrame:
    """Delivery time of every restocking order that has a delivery date."""
    return model["replacements"].distinct().where(F.col("deldate").isNotNull()).select(
        "taxid", "barcode", "orderdate", "status", delivery_days().alias("delivery_days"))


def provider_monthly_delivery(model: dict[str, DataFrame]) -> DataFrame:
    """Placed and fulfilled restocking orders and mean delivery days per provider and month."""
    orders = model["replacements"].distinct().where(F.col("status").isin("P", "F"))
    return orders.groupBy("taxid", month_label("orderdate").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("status") == "F").alias("n_fulfilled"),
        F.avg(F.when(F.col("deldate").isNotNull(), delivery_days())).alias("avg_delivery_days"))


def unordered_low_stock(model: dict[str, DataFrame]) -> DataFrame:
    """Low-stock items with no draft or placed restocking order, with shortfall and provider count."""
    open_orders = model["replacements"].where(F.col("status").isin("D", "P")).select("barcode")
    providers = model["supply_lines"].groupBy("barcode").agg(F.count_distinct("taxid").alias("n_providers"))
    low = low_stock_items(model).join(open_orders, "barcode", "left_anti")
    return low.join(providers, "barcode", "left").select(
        "barcode", "cur_stock", "min_stock", "max_stock",
        (F.col("max_stock") - F.col("cur_stock")).alias("shortfall"),
        F.coalesce("n_providers", F.lit(0)).cast("bigint").alias("n_providers"))


def provider_order_summary(model: dict[str, DataFrame], as_of: str | datetime,
                           taxid: str | None = None) -> DataFrame:
    """Provider details with placed/fulfilled order counts and mean delivery days.

    Orders counted are status P or F since ``as_of`` minus 12 months (time of
    day kept). The mean covers every counted order with a delivery date, so
    placed orders already delivered are included. Providers without orders
    get 0, 0 and NULL.
    """
    since = add_months(as_timestamp(as_of), -12)
    orders = _narrow(model["replacements"].distinct(), taxid).where(
        F.col("status").isin("P", "F") & (F.col("orderdate") >= ts_literal(since)))
    per_provider = orders.groupBy("taxid").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("status") == "F").alias("total_fulfilled"),
        F.avg(F.when(F.col("deldate").isNotNull(), delivery_days())).alias("avg_delivery_period"))
    providers = _narrow(model["providers"], taxid).select("taxid", "name", "address", "country").distinct()
    return providers.join(per_provider, "taxid", "left").select(
        "taxid", "name", "address", "country",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_fulfilled", F.lit(0)).cast("bigint").alias("total_fulfilled"),
        "avg_delivery_period")


def provider_cost_comparison(model: dict[str, DataFrame], taxid: str | None = None) -> DataFrame:
    """Per provider and supplied item: its cost against the item's min, max and mean absolute gap.

    The mean absolute gap includes the provider's own zero. It is computed
    from running sums over the item's costs in ascending order
    (``c*n_below - sum_below + sum_above - c*n_above``), so no pairs of
    supply lines are formed.
    """
    sl = model["supply_lines"]
    by_item = Window.partitionBy("barcode")
    upto = Window.partitionBy("barcode").orderBy(F.col("cost").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    c = F.col("cost")
    gaps = sl.select(
        "taxid", "barcode", c.alias("current_cost"),
        F.min(c).over(by_item).alias("min_cost"), F.max(c).over(by_item).alias("max_cost"),
        F.sum(c).over(by_item).alias("_s_all"), F.count(c).over(by_item).alias("_n_all"),
        F.sum(c).over(upto).alias("_s_le"), F.count(c).over(upto).alias("_n_le"))
    below = F.col("current_cost") * F.col("_n_le") - F.col("_s_le")
    above = (F.col("_s_all") - F.col("_s_le")) - F.col("current_cost") * (F.col("_n_all") - F.col("_n_le"))
    total_gap = below + above
    gaps = gaps.withColumn("avg_cost_diff", F.when(
        F.col("current_cost").isNotNull() & (F.col("_n_all") > 0),
        total_gap.cast("double") / F.col("_n_all").cast("double")))
    items = model["references"].select("barcode", "product").join(
        model["products"].select("product").where(F.col("product").isNotNull()), "product", "left_semi")
    out = _narrow(gaps, taxid).join(items, "barcode")
    return out.select("taxid", "product", "barcode", "current_cost", "min_cost", "max_cost",
                      "avg_cost_diff").distinct()


def _fmt2(col: Column) -> Column:
    """Two decimals, rounded half up; NULL prints as empty text."""
    return F.coalesce(F.round(col.cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string"), F.lit(""))


def _fmt_text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def provider_report_lines(model: dict[str, DataFrame], as_of: str | datetime,
                          taxid: str | None = None) -> DataFrame:
    """Printable report per provider: six header lines, then one line per supplied item.

    A tax id with several sets of details has a header for each, ordered by
    name, address and country, before its items. Item lines follow barcode
    order, then product order. Line numbers within a provider come from
    :func:`rank_within_key`, so one provider supplying a large share of all
    items does not sort in a single task.
    """
    summary = provider_order_summary(model, as_of, taxid)
    # Captions of the six header lines and of the item line, as the retailer's report prints them.
    headers = [
        F.concat(F.lit("Provider Name: "), _fmt_text(F.col("name"))),
        F.concat(F.lit("Address: "), _fmt_text(F.col("address"))),
        F.concat(F.lit("Country: "), _fmt_text(F.col("country"))),
        F.concat(F.lit("Total Orders Placed in Last Year: "), _fmt_text(F.col("total_orders"))),
        F.concat(F.lit("Total Orders Fulfilled in Last Year: "), _fmt_text(F.col("total_fulfilled"))),
        F.concat(F.lit("Average Delivery Period for Fulfilled Orders: "), _fmt2(F.col("avg_delivery_period")),
                 F.lit(" days")),
    ]
    head = summary.select("taxid", "name", "address", "country", F.posexplode(F.array(*headers)).alias("header", "line"))
    costs = provider_cost_comparison(model, taxid).join(summary.select("taxid").distinct(), "taxid", "left_semi")
    item_line = F.concat(
        F.lit("Product: "), _fmt_text(F.col("product")), F.lit(", Barcode: "), _fmt_text(F.col("barcode")),
        F.lit(", Current Cost: "), _fmt2(F.col("current_cost")), F.lit(", Min Cost: "), _fmt2(F.col("min_cost")),
        F.lit(", Max Cost: "), _fmt2(F.col("max_cost")), F.lit(", Avg Cost Diff: "), _fmt2(F.col("avg_cost_diff")))
    items = costs.select("taxid", "barcode", "product", F.lit(True).alias("is_item"), item_line.alias("line"))
    lines = head.withColumn("is_item", F.lit(False)).unionByName(items, allowMissingColumns=True)
    order = ["is_item", "name", "address", "country", "header", "barcode", "product", "line"]
    return rank_within_key(lines, "taxid", order).select("taxid", F.col("pos").alias("line_no"), "line")


def place_replacement_orders(model: dict[str, DataFrame], as_of: str | datetime) -> tuple[DataFrame, DataFrame]:
    """Place every draft restocking order of an item whose stock is below its minimum.

    Each such draft (status exactly ``D``) becomes status ``P`` with units
    ``max_stock - cur_stock`` and order date ``as_of``; delivery date and
    payment stay. Every provider's draft of the item gets the full shortfall.
    A draft stays unchanged when its placed key (taxid, barcode, as_of) would
    collide with another placed draft or an existing row, or when the item's
    low-stock rows disagree on the shortfall. Returns the whole table after
    the change and the drafts left unchanged because of a collision.
    Rerunning changes nothing further.
    """
    ts = ts_literal(as_timestamp(as_of))
    repl = model["replacements"].distinct()
    shortfall = model["references"].where(F.col("cur_stock") < F.col("min_stock")).groupBy("barcode").agg(
        F.min(F.col("max_stock") - F.col("cur_stock")).alias("_units"),
        F.count_distinct(F.col("max_stock") - F.col("cur_stock")).alias("_variants"))
    drafts = repl.where(F.col("status") == "D").join(
        shortfall.where(F.col("_variants") == 1), "barcode", "left_semi")
    key = ["taxid", "barcode"]
    per_key = drafts.groupBy(*key).agg(F.count(F.lit(1)).alias("_drafts"))
    existing = repl.exceptAll(drafts.select(*repl.columns)).where(F.col("orderdate") == ts).select(*key).distinct().withColumn("_taken", F.lit(True))
    flagged = (drafts.join(per_key, key).join(existing, key, "left")
               .withColumn("_collides", (F.col("_drafts") > 1) | F.col("_taken").isNotNull()))
    placed = flagged.where(~F.col("_collides")).join(shortfall.select("barcode", "_units"), "barcode").select(
        "taxid", "barcode", ts.alias("orderdate"), F.lit("P").alias("status"),
        F.col("_units").cast("int").alias("units"), "deldate", "payment")
    collisions = flagged.where(F.col("_collides")).select(*repl.columns)
    moved = flagged.where(~F.col("_collides")).select(*repl.columns)
    untouched = repl.exceptAll(moved)
    after = untouched.unionByName(placed).distinct()
    return after, collisions


def draft_replacement_orders(model: dict[str, DataFrame], as_of: str | datetime) -> tuple[DataFrame, DataFrame]:
    """Draft a restocking order with the cheapest provider for every low-stock item without an open order.

    An order is open while its status is ``D`` or ``P``. The draft fills the
    stock up to its maximum; ties in cost go to the lowest tax id. Returns the
    drafts, and the items that got none with the ``reason``: no provider has a
    cost, the item's rows disagree on the units, or there is nothing to order.
    """
    missing = (F.col("max_stock").cast("bigint") - F.col("cur_stock")).try_cast("int")
    low = model["references"].where(F.col("cur_stock") < F.col("min_stock")).groupBy("barcode").agg(
        F.min(missing).alias("units"), F.max(missing).alias("_most"), F.count_if(missing.isNull()).alias("_unknown"))
    open_orders = model["replacements"].where(F.col("status").isin("D", "P")).select("barcode")
    cheapest = model["supply_lines"].where(F.col("cost").isNotNull()).groupBy("barcode").agg(
        F.min(F.struct("cost", "taxid")).alias("_best"))
    reason = (F.when(F.col("_best").isNull(), "no provider has a cost")
              .when((F.col("_unknown") > 0) | (F.col("units") != F.col("_most")), "units are unclear")
              .when(F.col("units") < 1, "nothing to order"))
    judged = low.join(open_orders, "barcode", "left_anti").join(cheapest, "barcode", "left").withColumn("reason", reason)
    payment = (F.col("_best.cost") * F.col("units")).try_cast("decimal(12,2)")
    drafts = judged.where("reason is null").select(
        F.col("_best.taxid").alias("taxid"), "barcode", ts_literal(as_timestamp(as_of)).alias("orderdate"), "units",
        F.coalesce(payment, F.lit(0)).alias("payment"))
    return (conform(with_defaults(drafts, "replacements"), "replacements"),
            judged.where("reason is not null").select("barcode", "reason"))


def cascade_delete_providers(model: dict[str, DataFrame], taxids: DataFrame) -> dict[str, DataFrame]:
    """Delete providers with their supply lines, refusing any still referenced by restocking orders.

    Each requested tax id is assessed on its own: it is refused when some
    restocking order names it together with an item it supplies. Returns
    ``result`` (taxid, deleted, supply_lines_removed, blocking_orders) and
    the new ``providers`` and ``supply_lines`` tables.
    """
    requested = taxids.select("taxid").where(F.col("taxid").isNotNull()).distinct()
    sl = model["supply_lines"]
    blocking = model["replacements"].join(sl.select("taxid", "barcode"), ["taxid", "barcode"], "left_semi") \
        .join(requested, "taxid", "left_semi").groupBy("taxid").agg(F.count(F.lit(1)).alias("blocking_orders"))
    known = model["providers"].select("taxid").distinct().withColumn("_known", F.lit(True))
    lines = sl.join(requested, "taxid", "left_semi").groupBy("taxid").agg(F.count(F.lit(1)).alias("_lines"))
    assessed = (requested.join(blocking, "taxid", "left").join(known, "taxid", "left").join(lines, "taxid", "left")
              .withColumn("blocking_orders", F.coalesce("blocking_orders", F.lit(0)).cast("bigint"))
              .withColumn("deleted", F.col("_known").isNotNull() & (F.col("blocking_orders") == 0)))
    result = assessed.select(
        "taxid", "deleted",
        F.when(F.col("deleted"), F.coalesce("_lines", F.lit(0))).otherwise(0).cast("bigint").alias(
            "supply_lines_removed"),
        "blocking_orders")
    gone = assessed.where("deleted").select("taxid")
    return {
        "result": result,
        "providers": model["providers"].join(gone, "taxid", "left_anti"),
        "supply_lines": sl.join(gone, "taxid", "left_anti"),
    }
