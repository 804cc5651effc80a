"""Registered clients: deletion, guest matching, reviews.

Deleting a client moves its orders, lines and reviews to the guest tables
(the retailer keeps sales history without the account), then removes its
addresses, cards and client rows. Guest tables have narrower keys than the
client tables, so a moved row can collide with an existing guest row or with
another moved row; such rows are *quarantined* (returned separately, never
silently dropped): an existing row always stays, otherwise the row of the
lowest username is kept.

Note that "anonymous" tables keep names, contacts, addresses and cards, as the
model defines them; moving a client does not erase personal data.

The moved rows are few next to the tables. Operators that take ``stages``
store requested clients and moved rows there, so that each is computed once
and joined as the small table it is; the results can be read until ``stages``
is closed. Without it everything stays lazy.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.operators.common import staged
from roastline.operators.load import conform
from roastline.schema import ADDRESS_FIELDS

ORDER_KEY = ["orderdate", "contact", "dliv_town", "dliv_country"]
LINE_KEY = ORDER_KEY + ["barcode"]
CLIENT_TABLES = ["clients", "posts", "client_addresses", "client_cards", "orders_clients", "client_lines"]
# The nine tables a client deletion can change; the others stay as they are.
CHANGED_BY_DELETION = ["clients", "posts", "anonyposts", "orders_anonym", "lines_anonym", "client_addresses",
                       "client_cards", "orders_clients", "client_lines"]


def requested_users(model: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Distinct requested usernames (trailing blanks removed) that name an existing client."""
    asked = requests.select(F.rtrim(F.col("username")).alias("username")).where(F.col("username").isNotNull())
    return asked.join(model["clients"].select("username"), "username", "left_semi").distinct()


def _stored(df: DataFrame, stages: ExitStack | None) -> DataFrame:
    return stages.enter_context(staged(df)) if stages else df


def _lowest(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the lowest, comparing all columns in order, NULL lowest."""
    return df.groupBy(*keys).agg(F.min(F.struct(*df.columns)).alias("_row")).select("_row.*")


def _contact_of(model: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Per client of ``users``: guest contact (e-mail, else mobile) and the guest header fields."""
    c = _lowest(model["clients"].join(users, "username", "left_semi"), ["username"])
    return c.select(
        "username",
        F.coalesce(F.col("email"), F.col("mobile").cast("string")).alias("contact"),
        F.when(F.col("email").isNotNull(), F.col("mobile")).alias("contact2"),
        "name", "surn1", "surn2")


def _first_wins(moved: DataFrame, existing_keys: DataFrame, key: list[str], order: list[Column], stages: ExitStack | None) -> DataFrame:
    """Flag moved rows to quarantine: key already taken, or not the first of its key by ``order``."""
    moved, existing = _stored(moved, stages), existing_keys.select(*key)
    asked = moved.select(*[F.col(k).alias("_k_" + k) for k in key])
    same = reduce(lambda a, b: a & b, [existing[k].eqNullSafe(asked["_k_" + k]) for k in key])
    taken = _stored(existing.join(asked, same, "left_semi").distinct().withColumn("_taken", F.lit(True)), stages)
    ranked = moved.withColumn("_pos", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    cond = [moved[k].eqNullSafe(taken[k]) for k in key]
    flagged = ranked.join(taken, cond, "left")
    for k in key:
        flagged = flagged.drop(taken[k])
    return _stored(flagged.withColumn("_quarantine", F.col("_taken").isNotNull() | (F.col("_pos") > 1)).drop(
        "_taken", "_pos"), stages)


def move_purchases_to_anon(model: dict[str, DataFrame], users: DataFrame, stages: ExitStack | None = None) -> dict[str, DataFrame]:
    """Rewrite the given clients' orders and lines as guest orders and lines.

    Headers take name and contact from ``clients`` and both addresses from
    ``client_addresses`` (billing by bill town/country, delivery by town/country).
    Lines take card details from the client's card of that number. Where several
    rows match, the lowest counts, so every order and line is moved or
    quarantined exactly once. Lines whose header was not kept are quarantined
    with it. Returns the
    new ``orders_anonym``, ``lines_anonym``, ``orders_clients`` and
    ``client_lines`` plus ``quarantined_orders`` and ``quarantined_lines``
    (with their username).
    """
    who = _stored(_contact_of(model, users), stages)
    addr = _lowest(model["client_addresses"].join(users, "username", "left_semi"), ["username", "town", "country"])
    bill = addr.select("username", *[F.col(f).alias("bill_" + f) for f in ADDRESS_FIELDS])
    dliv = addr.select(F.col("username").alias("_du"), F.col("town").alias("_dt"), F.col("country").alias("_dc"),
                       *[F.col(f).alias("dliv_" + f) for f in ADDRESS_FIELDS if f not in ("town", "country")])
    orders = model["orders_clients"].join(users, "username", "left_semi")
    headers = (orders.join(who, "username")
               .join(bill, ["username", "bill_town", "bill_country"], "left")
               .join(dliv, (F.col("username") == F.col("_du")) & (F.col("town") == F.col("_dt"))
                     & (F.col("country") == F.col("_dc")), "left")
               .drop("_du", "_dt", "_dc")
               .withColumnsRenamed({"town": "dliv_town", "country": "dliv_country"}))
    header_cols = [f for f in conform(model["orders_anonym"], "orders_anonym").columns]
    headers = headers.select("username", *header_cols)
    row_order = [F.col("username").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in header_cols]
    headers = _first_wins(headers, model["orders_anonym"], ORDER_KEY, row_order, stages)

    cards = _lowest(model["client_cards"].join(users, "username", "left_semi"), ["username", "cardnum"]).select(
        "username", "cardnum", "card_comp", "card_holder", "card_expir")
    lines = model["client_lines"].join(users, "username", "left_semi")
    moved_lines = (lines.join(who.select("username", "contact"), "username")
                   .join(cards, ["username", "cardnum"], "left")
                   .select("username", "orderdate", "contact", F.col("town").alias("dliv_town"),
                           F.col("country").alias("dliv_country"), "barcode", "price", "quantity", "pay_type",
                           "pay_datetime", "card_comp", F.col("cardnum").alias("card_num"), "card_holder",
                           "card_expir"))
    header_id = ["username", "orderdate", "dliv_town", "dliv_country"]
    kept_headers = headers.where("not _quarantine").select(
        *[F.col(c).alias("_h_" + c) for c in header_id]).distinct().withColumn("_has_header", F.lit(True))
    line_cols = conform(model["lines_anonym"], "lines_anonym").columns
    moved_lines = moved_lines.join(
        kept_headers, [moved_lines[c].eqNullSafe(kept_headers["_h_" + c]) for c in header_id], "left").drop(
        *["_h_" + c for c in header_id])
    line_order = [F.col("_has_header").asc_nulls_last(), F.col("username").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in line_cols]
    kept_keys = model["lines_anonym"].select(*LINE_KEY)
    moved_lines = _first_wins(moved_lines, kept_keys, LINE_KEY, line_order, stages).withColumn(
        "_quarantine", F.col("_quarantine") | F.col("_has_header").isNull()).drop("_has_header")

    return {
        "orders_anonym": model["orders_anonym"].unionByName(
            headers.where(~F.col("_quarantine")).select(*header_cols)),
        "lines_anonym": model["lines_anonym"].unionByName(
            moved_lines.where(~F.col("_quarantine")).select(*line_cols)),
        "orders_clients": model["orders_clients"].join(users, "username", "left_anti"),
        "client_lines": model["client_lines"].join(users, "username", "left_anti"),
        "quarantined_orders": headers.where("_quarantine").drop("_quarantine"),
        "quarantined_lines": moved_lines.where("_quarantine").drop("_quarantine"),
    }


def move_posts_to_anon(model: dict[str, DataFrame], users: DataFrame, stages: ExitStack | None = None) -> dict[str, DataFrame]:
    """Copy the given clients' posts without the username into ``anonyposts``.

    ``anonyposts`` is keyed by post time alone: an existing row stays, then
    the post of the lowest username; the others are quarantined with their
    username. Returns new ``posts``, ``anonyposts`` and ``quarantined_posts``.
    """
    cols = [c for c in model["posts"].columns if c != "username"]
    moved = model["posts"].join(users, "username", "left_semi")
    order = [F.col("username").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in cols]
    flagged = _first_wins(moved, model["anonyposts"], ["postdate"], order, stages)
    return {
        "posts": model["posts"].join(users, "username", "left_anti"),
        "anonyposts": model["anonyposts"].unionByName(flagged.where(~F.col("_quarantine")).select(*cols)),
        "quarantined_posts": flagged.where("_quarantine").drop("_quarantine"),
    }


def delete_clients(model: dict[str, DataFrame], requests: DataFrame, stages: ExitStack | None = None) -> dict[str, DataFrame]:
    """Whole effect of deleting clients: move purchases and posts, then remove their rows.

    ``requests`` has a ``username`` column; unknown or repeated usernames
    change nothing, so running it again is a no-op. Returns the new model
    tables plus the quarantined orders, lines and posts.
    """
    users = _stored(requested_users(model, requests), stages)
    out = dict(model)
    out.update(move_purchases_to_anon(model, users, stages))
    out.update(move_posts_to_anon(out, users, stages))
    for table in ("client_addresses", "client_cards", "clients"):
        out[table] = out[table].join(users, "username", "left_anti")
    out.pop("sales_lines", None)
    return out


def endorse_posts(model: dict[str, DataFrame]) -> DataFrame:
    """Mark each review with the review author's last purchase of the item at or before the review.

    This is an as-of lookup: reviews and purchase lines of the same
    (username, barcode) are merged in time order and each review takes the
    latest purchase before it from a running maximum, so no review is paired
    with every purchase.
    """
    posts = model["posts"]
    post_cols = posts.columns
    tagged_posts = posts.select(*[F.col(c) for c in post_cols if c != "endorsed"],
                                F.col("postdate").alias("_t"), F.lit(1).alias("_kind"),
                                F.lit(None).cast("timestamp_ntz").alias("_bought"))
    purchases = model["client_lines"].where(F.col("username").isNotNull() & F.col("barcode").isNotNull()).select(
        "username", "barcode", F.col("orderdate").alias("_t")).join(
        posts.select("username", "barcode").distinct(), ["username", "barcode"], "left_semi").distinct()
    filler = {c: F.lit(None).cast(posts.schema[c].dataType) for c in post_cols
              if c not in ("username", "barcode", "endorsed")}
    tagged_lines = purchases.select("username", "barcode", *[v.alias(k) for k, v in filler.items()], "_t",
                                    F.lit(0).alias("_kind"), F.col("_t").alias("_bought"))
    merged = tagged_posts.unionByName(tagged_lines)
    w = Window.partitionBy("username", "barcode").orderBy(F.col("_t").asc_nulls_last(), "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    endorsed = F.when(F.col("barcode").isNotNull() & F.col("postdate").isNotNull(), F.max("_bought").over(w))
    out = merged.withColumn("endorsed", endorsed).where(F.col("_kind") == 1)
    return out.select(*post_cols)


def guest_client_matches(model: dict[str, DataFrame]) -> DataFrame:
    """Guest orders whose contact is a registered client's e-mail (case and blanks ignored) or mobile.

    One row per (contact, username): number of matching guest orders and
    their first and last order time. Guest orders are first aggregated per
    contact, so a contact with very many orders never skews the join; a
    contact matching one client both ways yields the same row twice, which
    the final distinct merges.
    """
    per_contact = model["orders_anonym"].where(F.col("contact").isNotNull()).groupBy("contact").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"))
    clients = model["clients"]
    by_email = clients.where(F.col("email").isNotNull()).select(
        "username", F.lower(F.trim(F.col("email"))).alias("_k")).distinct()
    by_mobile = clients.where(F.col("mobile").isNotNull()).select(
        "username", F.col("mobile").cast("string").alias("_k")).distinct()
    m1 = per_contact.withColumn("_k", F.lower(F.trim(F.col("contact")))).join(by_email, "_k")
    m2 = per_contact.withColumn("_k", F.col("contact")).join(by_mobile, "_k")
    cols = ["contact", "username", "n_orders", "first_order", "last_order"]
    return m1.select(*cols).unionByName(m2.select(*cols)).distinct()


def product_review_summary(model: dict[str, DataFrame]) -> DataFrame:
    """Per product: number of reviews, mean score, total likes and latest review."""
    return model["posts"].groupBy("product").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score"),
        F.sum(F.coalesce(F.col("likes"), F.lit(0))).cast("bigint").alias("total_likes"),
        F.max("postdate").alias("last_post"))
