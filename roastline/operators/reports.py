"""Sales reports: best sellers by month and by country.

Two counting modes exist for each report.

* ``count_once=False`` (default) reproduces the retailer's established
  reports, **which over-count**: the monthly report repeats a sale once per
  supply line of its item, and the geographic report pairs every registered
  line of an item with every guest line of the same item. Those numbers are
  kept because downstream users compare against them.
* ``count_once=True`` counts every sale exactly once.

The established numbers are never produced by enumerating line pairs, which is
quadratic for a popular item. Instead each report aggregates per item (and
country) first and applies closed-form identities to the sums: for an item
with ``n`` registered lines of total units ``U`` and ``m`` guest lines of total
``V``, the paired total is ``U*m + V*n``. All aggregates combine partially on
the map side, so a hot item or country never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions.dates import add_months, as_timestamp, day_start, month_start, ts_literal, year_start
from roastline.functions.parse import month_label
from roastline.operators.common import (
    DEFAULT_SALT_BUCKETS, as_double_mean, desc_key, exact_share_above, materialize, salted_join, top_per_group,
)
from roastline.operators.sales import lines_between, unified_lines

MONEY_OUT = "decimal(38,2)"


def _q() -> Column:
    return F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")


def _income() -> Column:
    return F.coalesce(F.col("price"), F.lit(0)) * F.coalesce(F.col("quantity"), F.lit(0))


# ----------------------------------------------------------- item lookups
def item_supply(model: dict[str, DataFrame]) -> DataFrame:
    """Per barcode: references rows, supply lines, their cost sum and lowest cost."""
    refs = model["references"].groupBy("barcode").agg(F.count(F.lit(1)).alias("n_refs"))
    supply = model["supply_lines"].groupBy("barcode").agg(
        F.count(F.lit(1)).alias("n_supply"), F.sum("cost").alias("cost_sum"),
        F.count("cost").alias("n_costed"), F.min("cost").alias("min_cost"))
    return refs.join(supply, "barcode", "left").select(
        "barcode", "n_refs", F.coalesce("n_supply", F.lit(0)).alias("n_supply"), "cost_sum",
        F.coalesce("n_costed", F.lit(0)).alias("n_costed"), "min_cost")


def varietal_items(model: dict[str, DataFrame]) -> DataFrame:
    """(barcode, varietal, n_pairs): how many (products, references) row pairs link them."""
    products = model["products"].select("product", "varietal")
    refs = model["references"].select("product", "barcode")
    return products.join(refs, "product").groupBy("barcode", "varietal").agg(
        F.count(F.lit(1)).alias("n_pairs"))


# ------------------------------------------------------- monthly reports
def _item_month_sales(lines: DataFrame, keys: list[Column]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count_distinct("orderdate").alias("number_of_purchases"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("quantity"))).alias("units_priced"),
        F.sum(F.col("price") * F.col("quantity")).alias("income"),
    )


def _counted(sales: DataFrame, supply: DataFrame, count_once: bool) -> DataFrame:
    """Apply the counting rule to per-(period, barcode) sums joined to item supply."""
    s = sales.join(supply, "barcode")
    if count_once:
        units = F.col("units")
        income = F.col("income")
        benefit = income - F.col("min_cost") * F.col("units_priced")
    else:
        copies = F.col("n_refs") * F.greatest(F.col("n_supply"), F.lit(1))
        units = F.col("units") * copies
        income = F.col("income") * copies
        cost = F.when(F.col("n_costed") > 0,
                      F.col("cost_sum") * F.col("units") * F.col("n_refs"))
        benefit = income - cost
    return s.withColumns({
        "units_sold": units.cast("bigint"),
        "total_income": income.cast(MONEY_OUT),
        "total_benefit": benefit.cast(MONEY_OUT),
    })


def monthly_bestsellers(model: dict[str, DataFrame], as_of: str | datetime,
                        count_once: bool = False) -> DataFrame:
    """Top item by units in each month since midnight of ``as_of`` minus 12 months.

    There is no upper bound, so the first month is usually partial. By
    default a line counts once per references row of its item times once per
    supply line (at least once), as the established report does; this
    over-counts items with several providers and can change the winner.
    ``count_once=True`` counts each line once and takes the lowest supply cost
    for the benefit. Ties go to the lowest barcode. Newest month first.
    """
    start = add_months(day_start(as_timestamp(as_of)), -12)
    lines = lines_between(model, lo=start)
    per_month = _item_month_sales(lines, [month_label("orderdate").alias("sale_period"), F.col("barcode")])
    counted = _counted(per_month, item_supply(model), count_once)
    payload = ["best_selling_reference", "number_of_purchases", "units_sold", "total_income", "total_benefit"]
    top = top_per_group(counted.withColumnRenamed("barcode", "best_selling_reference"), ["sale_period"],
                        [desc_key("units_sold"), F.col("best_selling_reference")], payload)
    return top.select(
        "sale_period", "best_selling_reference", F.col("number_of_purchases").cast("bigint"),
        "units_sold", "total_income", "total_benefit").orderBy(F.col("sale_period").desc())


def period_bestseller(model: dict[str, DataFrame], as_of: str | datetime, months: int = 5,
                      count_once: bool = False) -> DataFrame:
    """The single top item over the complete months before ``as_of``'s month.

    The window runs from the first day of the month of ``as_of`` minus
    ``months`` up to, but excluding, the first day of ``as_of``'s month.
    Counting follows :func:`monthly_bestsellers`. One row, or none for an
    empty window.
    """
    ts = as_timestamp(as_of)
    lo, hi = month_start(add_months(ts, -months)), month_start(ts)
    lines = lines_between(model, lo, hi, hi_inclusive=False)
    per_item = _item_month_sales(lines, [F.col("barcode")])
    counted = _counted(per_item, item_supply(model), count_once)
    payload = ["best_selling_reference", "units_sold", "total_income", "total_benefit"]
    return top_per_group(counted.withColumnRenamed("barcode", "best_selling_reference"), [],
                         [desc_key("units_sold"), F.col("best_selling_reference")], payload)


# ---------------------------------------------------- geographic reports
def last_year_window(as_of: str | datetime) -> tuple[datetime, datetime]:
    """1 January of last year to midnight starting 1 January of ``as_of``'s year."""
    hi = year_start(as_timestamp(as_of))
    return add_months(hi, -12), hi


def _in_window(lo: datetime, hi: datetime) -> Column:
    return F.col("orderdate").between(ts_literal(lo), ts_literal(hi))


def _channel_country_sums(lines: DataFrame, prefix: str = "") -> DataFrame:
    """Per (barcode, country): client n/U/I and guest m/V/J (NULL quantity and price as 0)."""
    is_client = F.col("channel") == "client"
    return lines.groupBy("barcode", "country").agg(
        F.count_if(is_client).alias(prefix + "n"),
        F.sum(F.when(is_client, _q()).otherwise(0)).alias(prefix + "U"),
        F.sum(F.when(is_client, _income()).otherwise(0)).alias(prefix + "I"),
        F.count_if(~is_client).alias(prefix + "m"),
        F.sum(F.when(~is_client, _q()).otherwise(0)).alias(prefix + "V"),
        F.sum(F.when(~is_client, _income()).otherwise(0)).alias(prefix + "J"),
    )


def _item_buyers(lines: DataFrame) -> DataFrame:
    """Distinct (barcode, country, channel, buyer) of ``lines``; built identically wherever it is
    needed, so Spark computes it once per query and reuses the exchange."""
    return lines.select("barcode", "country", "channel", "buyer").distinct()


def _with_item_totals(per_country: DataFrame, prefixes: list[str]) -> DataFrame:
    """Add per-barcode totals (suffix ``_b``) and the NULL-country client sums (suffix ``0``)."""
    w = Window.partitionBy("barcode")
    cols = {}
    null_country = F.col("country").isNull()
    for p in prefixes:
        for c in ("n", "U", "I", "m", "V", "J"):
            cols[f"{p}{c}_b"] = F.sum(p + c).over(w)
        for c in ("n", "U", "I"):
            cols[f"{p}{c}0"] = F.sum(F.when(null_country, F.col(p + c)).otherwise(0)).over(w)
    return per_country.withColumns(cols)


def _paired(p: str, value_client: str, value_guest: str) -> Column:
    """Units (or income) credited to this row's country by all client x guest pairs, in decimals as they may pass 64 bits."""
    k_known = F.col("country").isNotNull()

    def lines(c: str) -> Column:
        return F.col(p + c).cast("decimal(19,0)")

    own = F.when(k_known, F.col(p + value_client) * lines("m_b") + lines("n") * F.col(p + value_guest + "_b")).otherwise(0)
    from_unknown = F.col(p + value_client + "0") * lines("m") + lines("n0") * F.col(p + value_guest)
    return own + from_unknown


class WindowParts(NamedTuple):
    """The two aggregates of last year's lines that every geographic figure is derived from."""

    sums: DataFrame    # per (barcode, country): client n/U/I and guest m/V/J
    buyers: DataFrame  # distinct (barcode, country, channel, buyer)


def window_parts(model: dict[str, DataFrame], as_of: str | datetime, shared: bool = True) -> WindowParts:
    """Aggregate last calendar year's lines once; with ``shared`` both parts are materialized,
    so the report's many branches read them instead of rescanning the lines."""
    lo, hi = last_year_window(as_of)
    lines = lines_between(model, lo, hi)
    sums, buyers = _channel_country_sums(lines), _item_buyers(lines)
    if shared:
        sums, buyers = materialize(sums), materialize(buyers)
    return WindowParts(sums, buyers)


def _pair_units_in_window(window_sums: DataFrame) -> DataFrame:
    """Per (barcode, country): units and income credited when the in-window lines pair up."""
    sums = _with_item_totals(window_sums, [""])
    both = (F.col("n_b") > 0) & (F.col("m_b") > 0)
    return sums.select(
        "barcode", "country",
        F.when(both, _paired("", "U", "V")).when(F.col("n_b") > 0, F.col("U")).otherwise(F.col("V")).alias("units"),
        F.when(both, _paired("", "I", "J")).when(F.col("n_b") > 0, F.col("I")).otherwise(F.col("J")).alias("income"),
    )


def _set_id(countries: Column) -> Column:
    """Names a sorted array of countries, so that equal sets have one name."""
    return F.md5(F.to_json(countries))


def _paired_buyers(parts: WindowParts, item_varietals: DataFrame, buckets: int) -> DataFrame:
    """Distinct buyers credited to each (country, varietal) when the in-window lines pair up.

    A client line goes to its own country; with no country, to every guest
    country of the item (or NULL when the item has no guest line). A guest
    line goes to its own country when the item has no client line; otherwise
    to every known client country of the item, and also to its own country
    when some client line of the item has no country.

    A buyer thus reaches whole sets of countries, and few different sets
    exist: one per item at most, and one per country. Buyers are counted by the
    sets that they reach, and only these groups are spread over countries.
    """
    place = F.struct("country")
    known = (F.col("n") > 0) & F.col("country").isNotNull()
    items = parts.sums.groupBy("barcode").agg(
        F.sum("n").alias("n_b"), F.sum("m").alias("m_b"),
        F.sum(F.when(F.col("country").isNull(), F.col("n")).otherwise(0)).alias("n0_b"),
        F.sort_array(F.collect_list(F.when(known, place))).alias("client_set"),
        F.sort_array(F.collect_list(F.when(F.col("m") > 0, place))).alias("guest_set"))
    sets = items.select(F.explode(F.array("client_set", "guest_set")).alias("set")).union(
        parts.sums.select(F.array(place))).distinct().select(_set_id(F.col("set")).alias("set_id"), F.explode("set").alias("_c")).select(
        "set_id", "_c.country")

    is_client, unknown = F.col("channel") == "client", F.col("country").isNull()
    to_own = F.when(is_client, ~unknown | (F.col("m_b") == 0)).otherwise((F.col("n_b") == 0) | (F.col("n0_b") > 0))
    to_set = F.when(is_client & unknown & (F.col("m_b") > 0), F.col("guest_id")).when(~is_client & (F.col("n_b") > 0), F.col("client_id"))
    sold = items.select("barcode", "n_b", "m_b", "n0_b", _set_id(F.col("client_set")).alias("client_id"),
                        _set_id(F.col("guest_set")).alias("guest_id")).join(item_varietals.distinct(), "barcode")
    reached = salted_join(parts.buyers.where(F.col("buyer").isNotNull()), sold, ["barcode"], F.col("buyer"), buckets).select(
        "varietal", "channel", "buyer", F.explode(F.array_compact(F.array(F.when(to_own, _set_id(F.array(place))), to_set))).alias("set_id"))
    groups = reached.groupBy("varietal", "channel", "buyer").agg(F.sort_array(F.collect_set("set_id")).alias("reach")).groupBy(
        "varietal", "reach").agg(F.count(F.lit(1)).alias("n_buyers"))
    spread = groups.select("varietal", "n_buyers", F.md5(F.array_join("reach", "")).alias("reach"), F.explode("reach").alias("set_id"))
    return spread.join(sets, "set_id").select("varietal", "reach", "n_buyers", "country").distinct().groupBy(
        "country", "varietal").agg(F.sum("n_buyers").alias("total_buyers"))


def _rank_in_country(df: DataFrame) -> DataFrame:
    """Number varietals within a country by units descending, ties by varietal.

    The window is partitioned by country over already aggregated rows, so a
    partition holds at most one row per varietal.
    """
    w = Window.partitionBy("country").orderBy(F.col("total_units_sold").desc(), F.col("varietal").asc_nulls_last())
    return df.withColumn("rn", F.row_number().over(w))


def country_varietal_sales(model: dict[str, DataFrame], as_of: str | datetime, count_once: bool = False,
                           salt_buckets: int = DEFAULT_SALT_BUCKETS, parts: WindowParts | None = None) -> DataFrame:
    """Buyers, units, income and rank of each varietal in each country, last calendar year.

    By default this reproduces the established report, which pairs every
    in-window registered line of an item with every in-window guest line of
    the same item; a pair is credited to the registered line's country (or
    the guest's, when that is unknown) and its units are summed from both
    sides, so totals are inflated. ``count_once=True`` credits every line once
    to its own delivery country.
    """
    parts = parts or window_parts(model, as_of)
    pairs = varietal_items(model)
    if count_once:
        return _country_varietal_sales_once(parts, pairs, salt_buckets)

    per_item = _pair_units_in_window(parts.sums)
    sums = per_item.join(pairs, "barcode").groupBy("country", "varietal").agg(
        F.sum(F.col("units") * F.col("n_pairs")).alias("total_units_sold"),
        F.sum(F.col("income") * F.col("n_pairs")).alias("total_income"))
    buyers = _paired_buyers(parts, pairs.select("barcode", "varietal"), salt_buckets)
    joined = sums.join(buyers, sums["varietal"].eqNullSafe(buyers["varietal"])
                       & sums["country"].eqNullSafe(buyers["country"])).select(
        sums["country"], sums["varietal"], "total_buyers", "total_units_sold", "total_income")
    joined = joined.where(F.col("total_buyers") > 0)
    return _rank_in_country(joined).select(
        "country", "varietal", F.col("total_buyers").cast("bigint"),
        F.col("total_units_sold").cast("bigint"), F.col("total_income").cast(MONEY_OUT),
        F.col("rn").cast("int"))


def _country_varietal_sales_once(parts: WindowParts, pairs: DataFrame, buckets: int) -> DataFrame:
    item_varietals = pairs.select("barcode", "varietal").distinct()
    per_item = parts.sums.where(F.col("country").isNotNull()).select(
        "barcode", "country", (F.col("U") + F.col("V")).alias("units"), (F.col("I") + F.col("J")).alias("income"))
    sums = per_item.join(item_varietals, "barcode").groupBy("country", "varietal").agg(
        F.sum("units").alias("total_units_sold"), F.sum("income").alias("total_income"))
    buyers_per_item = parts.buyers.where(F.col("country").isNotNull() & F.col("buyer").isNotNull())
    buyers = salted_join(buyers_per_item, item_varietals, ["barcode"], F.col("buyer"), buckets).groupBy(
        "country", "varietal").agg(F.count_distinct("channel", "buyer").alias("total_buyers"))
    joined = sums.join(buyers, (sums["country"] == buyers["country"]) & sums["varietal"].eqNullSafe(buyers["varietal"]), "left").select(
        sums["country"], sums["varietal"], F.coalesce("total_buyers", F.lit(0)).alias("total_buyers"), "total_units_sold", "total_income")
    return _rank_in_country(joined).select(
        "country", "varietal", F.col("total_buyers").cast("bigint"),
        F.col("total_units_sold").cast("bigint"), F.col("total_income").cast(MONEY_OUT),
        F.col("rn").cast("int"))


def varietal_reach(model: dict[str, DataFrame], as_of: str | datetime, count_once: bool = False,
                   parts: WindowParts | None = None) -> DataFrame:
    """Per varietal: units sold last year and how many countries bought more than 1% of them.

    By default this reproduces the established count, which pairs registered
    and guest lines of an item across **all** dates and keeps a pair when
    either side falls in the window, so sales of other years leak in. The
    kept total is the all-dates paired total minus the total of pairs with
    both sides outside the window. ``count_once=True`` counts each in-window
    line once in its own country. The 1% test is exact integer arithmetic.
    """
    lo, hi = last_year_window(as_of)
    pairs = varietal_items(model)
    if count_once:
        window_sums = parts.sums if parts else _channel_country_sums(lines_between(model, lo, hi))
        per_item = window_sums.select("barcode", "country", (F.col("U") + F.col("V")).alias("units"))
        per_country = per_item.join(pairs.select("barcode", "varietal").distinct(), "barcode").groupBy(
            "varietal", "country").agg(F.sum("units").alias("units"))
    else:
        lines = unified_lines(model)
        outside = ~_in_window(lo, hi) | F.col("orderdate").isNull()
        both_sums = _channel_country_sums_split(lines, outside)
        t = _with_item_totals(both_sums, ["", "o_"])
        both = (F.col("n_b") > 0) & (F.col("m_b") > 0)
        kept = _paired("", "U", "V") - _paired("o_", "U", "V")
        in_client = F.col("U") - F.col("o_U")
        in_guest = F.col("V") - F.col("o_V")
        has_in = (F.col("n_b") + F.col("m_b")) - (F.col("o_n_b") + F.col("o_m_b")) > 0
        per_item = t.select(
            "barcode", "country",
            F.when(both, kept).when(F.col("n_b") > 0, in_client).otherwise(in_guest).alias("units"),
            has_in.alias("has_in"))
        per_item = per_item.where("has_in")
        per_country = per_item.join(pairs, "barcode").groupBy("varietal", "country").agg(
            F.sum(F.col("units") * F.col("n_pairs")).alias("units"))
    totals = F.sum("units").over(Window.partitionBy("varietal"))  # one row per country; keeps products without a varietal
    reach = per_country.withColumn("total_units", totals).groupBy("varietal", "total_units").agg(
        F.count_if(F.col("country").isNotNull() & exact_share_above(F.col("units"), F.col("total_units"))).alias(
            "potential_consumer_countries"))
    return reach.select("varietal", F.col("total_units").cast("bigint"),
                        F.col("potential_consumer_countries").cast("bigint"))


def _channel_country_sums_split(lines: DataFrame, outside: Column) -> DataFrame:
    """Per (barcode, country): all-dates client/guest sums and the out-of-window part (prefix ``o_``)."""
    is_client = F.col("channel") == "client"
    out = outside
    return lines.groupBy("barcode", "country").agg(
        F.count_if(is_client).alias("n"),
        F.sum(F.when(is_client, _q()).otherwise(0)).alias("U"),
        F.sum(F.when(is_client, _income()).otherwise(0)).alias("I"),
        F.count_if(~is_client).alias("m"),
        F.sum(F.when(~is_client, _q()).otherwise(0)).alias("V"),
        F.sum(F.when(~is_client, _income()).otherwise(0)).alias("J"),
        F.count_if(is_client & out).alias("o_n"),
        F.sum(F.when(is_client & out, _q()).otherwise(0)).alias("o_U"),
        F.sum(F.when(is_client & out, _income()).otherwise(0)).alias("o_I"),
        F.count_if(~is_client & out).alias("o_m"),
        F.sum(F.when(~is_client & out, _q()).otherwise(0)).alias("o_V"),
        F.sum(F.when(~is_client & out, _income()).otherwise(0)).alias("o_J"),
    )


def varietal_trademarks(model: dict[str, DataFrame]) -> DataFrame:
    """Each varietal's distinct product names, sorted by code point and joined by ', '.

    The whole list is returned; nothing is truncated.
    """
    products = model["products"].where(F.col("varietal").isNotNull() & F.col("product").isNotNull())
    return products.groupBy("varietal").agg(
        F.array_join(F.array_sort(F.collect_set("product")), ", ").alias("trademarks"))


def varietal_line_quantity(model: dict[str, DataFrame], as_of: str | datetime, count_once: bool = True,
                           parts: WindowParts | None = None) -> DataFrame:
    """Lines and mean quantity per varietal over last calendar year (NULL quantity as 0).

    With ``count_once`` a line counts once for every distinct varietal of its
    item; otherwise once per linking (products, references) row pair, as the
    established geographic report averages it.
    """
    lo, hi = last_year_window(as_of)
    window_sums = parts.sums if parts else _channel_country_sums(lines_between(model, lo, hi))
    per_item = window_sums.groupBy("barcode").agg(
        F.sum(F.col("n") + F.col("m")).alias("n"), F.sum(F.col("U") + F.col("V")).alias("q"))
    pairs = varietal_items(model)
    weight = F.lit(1) if count_once else F.col("n_pairs")
    per_v = per_item.join(pairs, "barcode").groupBy("varietal").agg(
        F.sum(F.col("n") * weight).alias("n_lines"), F.sum(F.col("q") * weight).alias("q"))
    return per_v.select("varietal", F.col("n_lines").cast("bigint"),
                        as_double_mean(F.col("q"), F.col("n_lines")).alias("avg_quantity"))


def geographic_bestsellers(model: dict[str, DataFrame], as_of: str | datetime, count_once: bool = False,
                           salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Best-selling varietal per country last year, with mean line quantity, reach and products.

    Each country's rank-1 varietal of :func:`country_varietal_sales` is joined
    to :func:`varietal_reach`; a country whose winner exceeds 1% nowhere is
    dropped. Counting mode applies to every part. Rows are sorted by units
    descending.
    """
    parts = window_parts(model, as_of)
    sales = country_varietal_sales(model, as_of, count_once, salt_buckets, parts).where(F.col("rn") == 1)
    reach = varietal_reach(model, as_of, count_once, parts).where(F.col("potential_consumer_countries") >= 1)
    mean = varietal_line_quantity(model, as_of, count_once, parts).select(
        "varietal", F.col("avg_quantity").alias("avg_units_sold_per_reference"))
    marks = varietal_trademarks(model)
    out = (sales.join(reach.select("varietal", "potential_consumer_countries"), "varietal")
           .join(mean, "varietal", "left").join(marks, "varietal", "left"))
    return out.select(
        "country", "varietal", "total_buyers", "total_units_sold", "total_income",
        "avg_units_sold_per_reference", "potential_consumer_countries", "trademarks",
    ).orderBy(F.col("total_units_sold").desc_nulls_first(), F.col("country").asc_nulls_last())


def item_margins(model: dict[str, DataFrame], as_of: str | datetime) -> DataFrame:
    """Per catalogued item over the trailing twelve months: lines, units, income, lowest
    supply cost and gross margin (income minus lowest cost times units), each sale once.

    The window starts at midnight of ``as_of`` minus 12 months, as in
    :func:`monthly_bestsellers`. Margin is NULL for an item without a supply
    line; ``margin_rate`` is margin over income.
    """
    start = add_months(day_start(as_timestamp(as_of)), -12)
    per_item = lines_between(model, lo=start).groupBy("barcode").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("quantity"))).alias("units_priced"),
        F.sum(F.col("price") * F.col("quantity")).alias("income"))
    joined = per_item.join(item_supply(model), "barcode")
    margin = F.col("income") - F.col("min_cost") * F.col("units_priced")
    return joined.select(
        "barcode", F.col("n_lines").cast("bigint"), F.col("units").cast("bigint"),
        F.col("income").cast(MONEY_OUT), F.col("min_cost").alias("lowest_cost"), margin.cast(MONEY_OUT).alias("margin"),
        F.when(F.col("income") != 0, margin.cast("double") / F.col("income").cast("double")).alias("margin_rate"))
