"""Which client accounts and guest contacts belong to one person.

Buyers that share an e-mail, a mobile or a card are one person, and so are
buyers linked through others. Each identifier links its buyers to the lowest of
them, so a widely shared one gives as many links as it has buyers, not pairs.
The links are then redrawn until every buyer points at its person: large-star
and small-star steps, which need few rounds however long a chain is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.operators.common import materialize


def _email(value: Column) -> Column:
    return F.concat(F.lit("email:"), F.nullif(F.lower(F.trim(value)), F.lit("")))


def _number(kind: str, value: Column) -> Column:
    return F.concat(F.lit(kind + ":"), F.regexp_replace(value.cast("string"), r"\A0+(?=[0-9])", ""))


def buyer_identifiers(model: dict[str, DataFrame]) -> DataFrame:
    """``buyer`` (channel, colon and name) and ``identifier`` of every e-mail, mobile and card on a buyer's rows.

    A guest's contact of digits alone is a mobile. Every buyer has at least one
    row; ``identifier`` is NULL where something is missing.
    """
    client, guest = F.concat(F.lit("client:"), F.col("username")), F.concat(F.lit("guest:"), F.col("contact"))
    contact = F.when(F.col("contact").rlike(r"\A[0-9]+\z"), _number("mobile", F.col("contact"))).otherwise(_email(F.col("contact")))
    clients, guests = model["clients"].where("username is not null"), model["orders_anonym"].where("contact is not null")
    cards = model["client_cards"].join(clients.select("username").distinct(), "username", "left_semi")
    guest_cards = model["lines_anonym"].where("card_num is not null").select("contact", "card_num").distinct().join(
        guests.select("contact").distinct(), "contact", "left_semi")
    return clients.select(client.alias("buyer"), F.explode(F.array(_email(F.col("email")), _number("mobile", F.col("mobile")))).alias("identifier")).union(
        guests.select(guest, F.explode(F.array(contact, _number("mobile", F.col("contact2")))))).union(
        cards.select(client, _number("card", F.col("cardnum")))).union(
        guest_cards.select(guest, _number("card", F.col("card_num")))).distinct()


def _redraw(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (``high``, ``low``)."""
    both = links.union(links.select("low", "high")).toDF("at", "near")
    lowest = both.groupBy("at").agg(F.least(F.min("near"), F.col("at")).alias("low"))
    links = both.where("near > at").join(lowest, "at").select(F.col("near").alias("high"), "low").distinct()
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    near = links.join(lowest, "high").where("low > lowest").select("low", "lowest")
    return near.union(lowest).toDF("high", "low").distinct()


def link_to_lowest(links: DataFrame) -> DataFrame:
    """From links (``high`` > ``low``), one row per linked ``high`` with the lowest name that it reaches as ``low``."""
    state = None
    while True:
        links = materialize(links)
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return links
        state = seen
        links = _redraw(links)


def buyer_identities(model: dict[str, DataFrame]) -> DataFrame:
    """Every buyer with the ``person`` it belongs to, named after the person's lowest buyer, and how many buyers that person is."""
    found = materialize(buyer_identifiers(model))
    named = found.where("identifier is not null")
    shared = named.groupBy("identifier").agg(F.min("buyer").alias("low"), F.count("*").alias("n")).where("n > 1")
    links = named.join(shared, "identifier").where("buyer > low").select(F.col("buyer").alias("high"), "low").distinct()
    persons = link_to_lowest(links)
    others = persons.groupBy("low").agg(F.count("*").alias("n_others"))
    return (found.select("buyer").distinct().join(persons.withColumnRenamed("high", "buyer"), "buyer", "left")
            .select("buyer", F.coalesce("low", "buyer").alias("person"))
            .join(others.withColumnRenamed("low", "person"), "person", "left")
            .select(F.substring_index("buyer", ":", 1).alias("channel"), F.expr("substring(buyer, instr(buyer, ':') + 1)").alias("buyer"), "person",
                    (F.coalesce("n_others", F.lit(0)) + 1).cast("bigint").alias("n_buyers")))
