"""Normalise the three raw feeds into the typed 16-table retail model.

Every loader cleans its columns first (trailing blanks removed, blank text as
NULL, text failing its format as NULL) and then keeps the distinct set of
whole rows. Key conflicts are therefore kept, not silently resolved: the
audits report them. The only resolution is the one the model prescribes: a
provider's several costs for one item keep the lowest.

Both sales channels come from one pass over ``trolley``: :func:`sales_lines`
builds the de-duplicated lines of registered clients and guests together, and
:func:`client_lines` / :func:`lines_anonym` are views of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.functions.parse import (
    card_expiry, card_number, initial, packaging_parts, plain_int, price, rounded_int,
    timestamp_from_text,
)
from roastline.functions.text import clean, trimmed
from roastline.schema import ADDRESS_FIELDS, COLUMN_DEFAULTS, MODEL_SCHEMAS

def null_ts() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def empty_table(spark, name: str) -> DataFrame:
    return spark.createDataFrame([], MODEL_SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a frame to the declared column order and types of a model table."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in MODEL_SCHEMAS[name].fields])


def with_defaults(df: DataFrame, name: str) -> DataFrame:
    """Add the columns of a model table that ``df`` leaves out, with their declared default or NULL."""
    declared = COLUMN_DEFAULTS.get(name, {})
    return df.withColumns({f.name: F.lit(declared.get(f.name)).cast(f.dataType)
                           for f in MODEL_SCHEMAS[name].fields if f.name not in df.columns})


# ---------------------------------------------------------------- catalogue
def _catalogue_product(c: DataFrame) -> DataFrame:
    return c.select(
        clean("product").alias("product"),
        initial(clean("coffea"), upper=False).alias("coffea"),
        clean("varietal").alias("varietal"),
        clean("origin").alias("origin"),
        initial(clean("roasting")).alias("roast"),
        initial(clean("decaf")).alias("decaf"),
    )


def load_varietals(catalogue: DataFrame) -> DataFrame:
    """Distinct cleaned varietal names (NULL dropped)."""
    name = clean("varietal")
    return catalogue.select(name.alias("name")).where(F.col("name").isNotNull()).distinct()


def load_origins(catalogue: DataFrame) -> DataFrame:
    """Distinct cleaned origin names (NULL dropped)."""
    return catalogue.select(clean("origin").alias("name")).where(F.col("name").isNotNull()).distinct()


def load_products(catalogue: DataFrame, trolley: DataFrame) -> DataFrame:
    """Catalogue products plus products sold but never catalogued (``trolley`` is typed, see :func:`typed_trolley`).

    A backfilled product is decaffeinated unless its ``dcafprocess`` starts
    with ``-``; a missing process counts as decaffeinated.
    """
    from_catalogue = _catalogue_product(catalogue)
    known = from_catalogue.select("product").where(F.col("product").isNotNull())
    sold = trolley.select(
        "product",
        initial(F.col("coffea"), upper=False).alias("coffea"),
        "varietal", "origin",
        initial(F.col("roasting")).alias("roast"),
        F.when(F.col("dcafprocess").startswith("-"), F.lit("N")).otherwise(F.lit("Y")).alias("decaf"),
    ).where(F.col("product").isNotNull())
    backfill = sold.distinct().join(known, "product", "left_anti")
    return conform(from_catalogue.unionByName(backfill).distinct(), "products")


def _format_code(fmt: Column) -> Column:
    return F.when(fmt == F.lit("raw bean"), F.lit("B")).otherwise(initial(fmt))


def load_references(catalogue: DataFrame, trolley: DataFrame) -> DataFrame:
    """Items (barcodes) from the catalogue plus items sold but not catalogued (``trolley`` is typed).

    Backfilled items take the default stock levels.
    """
    pack_type, amount, unit = packaging_parts(clean("packaging"))
    from_catalogue = catalogue.select(
        clean("barcode").alias("barcode"),
        trimmed("product").alias("product"),
        _format_code(clean("format")).alias("format"),
        pack_type.alias("pack_type"), unit.alias("pack_unit"), amount.alias("quantity"),
        price(clean("retail_price")).alias("price"),
        plain_int(clean("cur_stock")).alias("cur_stock"),
        plain_int(clean("min_stock")).alias("min_stock"),
        plain_int(clean("max_stock")).alias("max_stock"),
    ).where(F.col("barcode").isNotNull())
    known = from_catalogue.select("barcode")
    sold = trolley.select(
        "barcode", F.col("product_trimmed").alias("product"), _format_code(F.col("prodtype")).alias("format"),
        "pack_type", "pack_unit", F.col("pack_amount").alias("quantity"), "price",
    ).where(F.col("barcode").isNotNull())
    backfill = with_defaults(sold.distinct().join(known, "barcode", "left_anti"), "references")
    return conform(from_catalogue.unionByName(backfill).distinct(), "references")


def load_providers(catalogue: DataFrame) -> DataFrame:
    """Providers of catalogue rows that carry a tax id; every variant of a tax id is kept."""
    return conform(catalogue.select(
        clean("prov_taxid").alias("taxid"),
        clean("supplier").alias("name"),
        clean("prov_person").alias("person"),
        clean("prov_email").alias("email"),
        plain_int(clean("prov_mobile")).alias("mobile"),
        clean("prov_bankacc").alias("bankacc"),
        clean("prov_address").alias("address"),
        clean("prov_country").alias("country"),
    ).where(F.col("taxid").isNotNull()).distinct(), "providers")


def load_supply_lines(catalogue: DataFrame) -> DataFrame:
    """One cost per (provider, item); conflicting costs keep the lowest.

    The aggregate is partial on the map side, so repeated catalogue rows are
    combined before the shuffle.
    """
    rows = catalogue.select(
        clean("prov_taxid").alias("taxid"),
        clean("barcode").alias("barcode"),
        price(clean("cost_price"), 10, 2).alias("cost"),
    ).where(F.col("taxid").isNotNull() & F.col("barcode").isNotNull())
    return conform(rows.groupBy("taxid", "barcode").agg(F.min("cost").alias("cost")), "supply_lines")


# ------------------------------------------------------------------ trolley
TEXT_COLUMNS = ["coffea", "varietal", "origin", "roasting", "dcafprocess", "barcode", "prodtype", "username",
                "user_passw", "client_name", "client_surn1", "client_surn2", "client_email", "client_mobile",
                "payment_type", "card_company", "card_holder"]


def typed_trolley(trolley: DataFrame) -> DataFrame:
    """The sales feed cleaned and parsed once: one typed row per raw row.

    Text is cleaned (trailing blanks removed, blank as NULL) and dates, prices,
    quantities, mobiles, card numbers, expiries and packaging are parsed. All
    trolley-derived tables are projections of this frame, so a job that
    stages it once never parses the feed twice. Cleaning is a step of its own:
    parsers name their text several times, and would clean it each time.
    """
    cleaned = trolley.select(*[clean(c).alias(c) for c in trolley.columns], trimmed("product").alias("product_trimmed"))
    pack_type, amount, unit = packaging_parts("packaging")
    return cleaned.select(
        "product", "product_trimmed", *TEXT_COLUMNS,
        pack_type.alias("pack_type"), unit.alias("pack_unit"), amount.alias("pack_amount"),
        price("base_price").alias("price"),
        timestamp_from_text("reg_date", "reg_time").alias("reg_datetime"),
        plain_int("client_mobile").alias("mobile"),
        F.coalesce("client_email", "client_mobile").alias("contact"),
        timestamp_from_text("orderdate", "ordertime").alias("orderdate"),
        timestamp_from_text("dliv_date", "dliv_time").alias("dliv_datetime"),
        *["bill_" + f for f in ADDRESS_FIELDS],
        *["dliv_" + f for f in ADDRESS_FIELDS],
        rounded_int("quantity").alias("quantity"),
        timestamp_from_text("payment_date", "payment_time").alias("pay_datetime"),
        card_number("card_number").alias("card_num"),
        card_expiry("card_expiratn").alias("card_expir"),
    )


def load_clients(trolley: DataFrame) -> DataFrame:
    """Registered clients; preference is EMAIL with an e-mail, else SMS (``trolley`` is typed)."""
    rows = trolley.select(
        "username", "reg_datetime", "user_passw",
        F.col("client_name").alias("name"), F.col("client_surn1").alias("surn1"),
        F.col("client_surn2").alias("surn2"), F.col("client_email").alias("email"), "mobile",
        F.when(F.col("client_email").isNotNull(), F.lit("EMAIL")).otherwise(F.lit("SMS")).alias("preference"),
    ).where(F.col("username").isNotNull())
    return conform(with_defaults(rows.distinct(), "clients"), "clients")


def post_rows(posts_raw: DataFrame) -> DataFrame:
    """Cleaned and typed review rows, before de-duplication."""
    return posts_raw.select(
        clean("username").alias("username"),
        timestamp_from_text(clean("post_date"), clean("post_time")).alias("postdate"),
        clean("barcode").alias("barcode"),
        clean("product").alias("product"),
        plain_int(clean("score")).alias("score"),
        clean("title").alias("title"),
        clean("text").alias("text"),
        plain_int(clean("likes")).alias("likes"),
        null_ts().alias("endorsed"),
    )


def reviewed_items(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Keep reviews whose product has at least one item."""
    sold_products = references.select("product").where(F.col("product").isNotNull())
    return conform(posts.join(sold_products, "product", "left_semi"), "posts")


def load_posts(posts_raw: DataFrame, references: DataFrame) -> DataFrame:
    """Reviews of products that have at least one item; ``endorsed`` starts NULL."""
    return reviewed_items(post_rows(posts_raw), references).distinct()


def load_orders_anonym(trolley: DataFrame) -> DataFrame:
    """Guest order headers with contact and both addresses inline (``trolley`` is typed).

    ``contact`` is the e-mail, else the mobile text; ``contact2`` is the mobile
    only when there is an e-mail.
    """
    rows = trolley.where(F.col("username").isNull()).select(
        "orderdate", "contact",
        F.when(F.col("client_email").isNotNull(), F.col("mobile")).alias("contact2"),
        "dliv_datetime",
        F.col("client_name").alias("name"), F.col("client_surn1").alias("surn1"),
        F.col("client_surn2").alias("surn2"),
        *["bill_" + f for f in ADDRESS_FIELDS],
        *["dliv_" + f for f in ADDRESS_FIELDS],
    )
    return conform(rows.distinct(), "orders_anonym")


SALES_COLUMNS = ["channel", "buyer", "orderdate", "town", "country", "barcode", "price", "quantity",
                 "pay_type", "pay_datetime", "card_comp", "card_num", "card_holder", "card_expir"]


def sales_lines(trolley: DataFrame) -> DataFrame:
    """De-duplicated sales lines of both channels from one scan of the typed feed; see :func:`sales_line_rows`."""
    return sales_line_rows(trolley).distinct()


def sales_line_rows(trolley: DataFrame) -> DataFrame:
    """Sales lines of both channels, before de-duplication (``trolley`` is typed).

    ``channel`` is ``client`` for rows with a username and ``guest`` otherwise;
    ``buyer`` is the username or the guest contact. Card details other than the
    number belong to guest lines only, so they are NULL on client lines before
    the distinct: identical lines collapse and quantities are never added.
    """
    is_client = F.col("username").isNotNull()

    def guest_only(c: str) -> Column:
        return F.when(~is_client, F.col(c))

    return trolley.select(
        F.when(is_client, F.lit("client")).otherwise(F.lit("guest")).alias("channel"),
        F.when(is_client, F.col("username")).otherwise(F.col("contact")).alias("buyer"),
        "orderdate",
        F.col("dliv_town").alias("town"),
        F.col("dliv_country").alias("country"),
        "barcode", "price", "quantity",
        F.col("payment_type").alias("pay_type"),
        "pay_datetime",
        guest_only("card_company").alias("card_comp"),
        "card_num",
        guest_only("card_holder").alias("card_holder"),
        guest_only("card_expir").alias("card_expir"),
    )


def client_lines(sales: DataFrame) -> DataFrame:
    """Registered order lines, as a view of :func:`sales_lines`."""
    return conform(sales.where(F.col("channel") == "client").select(
        "orderdate", F.col("buyer").alias("username"), "town", "country", "barcode", "price",
        "quantity", "pay_type", "pay_datetime", F.col("card_num").alias("cardnum")), "client_lines")


def lines_anonym(sales: DataFrame) -> DataFrame:
    """Guest order lines, as a view of :func:`sales_lines`."""
    return conform(sales.where(F.col("channel") == "guest").select(
        "orderdate", F.col("buyer").alias("contact"), F.col("town").alias("dliv_town"),
        F.col("country").alias("dliv_country"), "barcode", "price", "quantity", "pay_type",
        "pay_datetime", "card_comp", "card_num", "card_holder", "card_expir"), "lines_anonym")


def _address(trolley: DataFrame, prefix: str) -> DataFrame:
    return trolley.where(F.col("username").isNotNull()).select(
        "username", *[F.col(prefix + f).alias(f) for f in ADDRESS_FIELDS]).distinct()


def load_client_addresses(trolley: DataFrame) -> DataFrame:
    """Billing addresses, then delivery addresses in towns a client does not hold yet (``trolley`` is typed).

    A delivery address is dropped when a billing address of the same client
    matches its (town, country); a NULL part on either side matches anything,
    as a tuple ``NOT IN`` does. Complete keys use a plain anti-join; only the
    rare rows with a NULL part need the tolerant comparison.
    """
    billing = _address(trolley, "bill_")
    delivery = _address(trolley, "dliv_")
    keys = ["username", "town", "country"]
    bill_keys = billing.select(*keys).distinct()
    partial_bill = bill_keys.where(F.col("town").isNull() | F.col("country").isNull())

    def tolerant_anti(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(F.col("username").alias("_u"), F.col("town").alias("_t"),
                         F.col("country").alias("_c"))
        cond = ((F.col("username") == F.col("_u"))
                & (F.col("town").isNull() | F.col("_t").isNull() | (F.col("town") == F.col("_t")))
                & (F.col("country").isNull() | F.col("_c").isNull() | (F.col("country") == F.col("_c"))))
        return left.join(r, cond, "left_anti")

    complete = delivery.where(F.col("town").isNotNull() & F.col("country").isNotNull())
    incomplete = delivery.where(F.col("town").isNull() | F.col("country").isNull())
    new_complete = tolerant_anti(complete.join(bill_keys, keys, "left_anti"), partial_bill)
    new_incomplete = tolerant_anti(incomplete, bill_keys)
    added = new_complete.unionByName(new_incomplete)
    return conform(billing.unionByName(added).distinct(), "client_addresses")


def load_client_cards(trolley: DataFrame) -> DataFrame:
    """Registered clients' cards that have a numeric card number (``trolley`` is typed)."""
    rows = trolley.where(F.col("username").isNotNull() & F.col("card_num").isNotNull()).select(
        F.col("card_num").alias("cardnum"), "username", F.col("card_company").alias("card_comp"),
        "card_holder", "card_expir")
    return conform(rows.distinct(), "client_cards")


def load_orders_clients(trolley: DataFrame) -> DataFrame:
    """Registered order headers; town and country are the delivery ones (``trolley`` is typed)."""
    rows = trolley.where(F.col("username").isNotNull()).select(
        "orderdate", "username", F.col("dliv_town").alias("town"), F.col("dliv_country").alias("country"),
        "dliv_datetime", "bill_town", "bill_country")
    return conform(with_defaults(rows.distinct(), "orders_clients"), "orders_clients")


def load_model(catalogue: DataFrame, trolley: DataFrame, posts_raw: DataFrame,
               replacements: DataFrame) -> dict[str, DataFrame]:
    """All 16 tables of the model as lazy DataFrames, in parent-first order.

    ``trolley`` is the typed sales feed (:func:`typed_trolley`). ``replacements``
    is taken as its distinct rows and ``anonyposts`` starts empty. The extra
    entry ``sales_lines`` holds both line tables in one shape, built from a
    single pass over the feed, for reports that read both.
    """
    spark = catalogue.sparkSession
    references = load_references(catalogue, trolley)
    sales = sales_lines(trolley)
    return {
        "varietals": load_varietals(catalogue),
        "origins": load_origins(catalogue),
        "products": load_products(catalogue, trolley),
        "references": references,
        "providers": load_providers(catalogue),
        "supply_lines": load_supply_lines(catalogue),
        "replacements": conform(replacements.distinct(), "replacements"),
        "clients": load_clients(trolley),
        "posts": load_posts(posts_raw, references),
        "anonyposts": empty_table(spark, "anonyposts"),
        "orders_anonym": load_orders_anonym(trolley),
        "lines_anonym": lines_anonym(sales),
        "client_addresses": load_client_addresses(trolley),
        "client_cards": load_client_cards(trolley),
        "orders_clients": load_orders_clients(trolley),
        "client_lines": client_lines(sales),
        "sales_lines": sales,
    }
