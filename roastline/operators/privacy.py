"""A copy of the model for analysts that doesn't tell who the buyers are.

Usernames, guest contacts and card numbers become keyed digests (HMAC-SHA-256),
equal exactly where the originals are, so tables still join and buyers can be
counted. Without the secret nobody can tell, even by trying all known names,
which pseudonym is whose. The secret is part of the query plan: keep plans and
event logs of the job as safe as the model itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.schema import ADDRESS_FIELDS, MODEL_TABLES

#: Columns that become pseudonyms, with the kind of thing that they name.
PSEUDONYMS = {"username": "username", "contact": "contact", "cardnum": "card", "card_num": "card"}

_STREET = [f for f in ADDRESS_FIELDS if f not in ("town", "country")]
#: Columns about buyers that the copy lacks.
LEFT_OUT = {
    "clients": ["user_passw", "name", "surn1", "surn2", "email", "mobile"],
    "orders_anonym": ["contact2", "name", "surn1", "surn2", *["bill_" + f for f in _STREET], *["dliv_" + f for f in _STREET]],
    "lines_anonym": ["card_holder", "card_expir"],
    "client_addresses": _STREET,
    "client_cards": ["card_holder", "card_expir"],
}


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text in lowercase hex, as RFC 2104 defines it; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def pseudonymous_model(model: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """All tables of the model, row by row, with pseudonyms and without personal details.

    Reviews keep title and text as written, whatever their authors tell there.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    out = {}
    for table in MODEL_TABLES:
        rows = model[table].drop(*LEFT_OUT.get(table, []))
        out[table] = rows.withColumns({c: keyed_digest(F.concat(F.lit(kind + ":"), F.col(c).cast("string")), secret)
                                       for c, kind in PSEUDONYMS.items() if c in rows.columns})
    return out


def pseudonymous_lines(copy: dict[str, DataFrame]) -> DataFrame:
    """The sales lines of both channels in a pseudonymous copy."""
    same = ["barcode", "price", "quantity", "pay_type"]
    client = copy["client_lines"].select(F.lit("client").alias("channel"), F.col("username").alias("buyer"), F.col("cardnum").alias("card"),
                                         "orderdate", "town", "country", *same)
    guest = copy["lines_anonym"].select(F.lit("guest").alias("channel"), F.col("contact").alias("buyer"), F.col("card_num").alias("card"),
                                        "orderdate", F.col("dliv_town").alias("town"), F.col("dliv_country").alias("country"), *same)
    return client.unionByName(guest)
