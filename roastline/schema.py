"""Schemas of the raw feeds and of the typed 16-table retail model.

The raw feeds are wide and text-only, so they are always read with an explicit
all-string schema. The model tables carry the declared keys, required columns,
widths and code domains that the audits in :mod:`roastline.operators.quality`
check, since Parquet itself enforces none of them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

ADDRESS_FIELDS = ["waytype", "wayname", "gate", "block", "stairw", "floor", "door", "zip", "town", "country"]

CATALOGUE_COLUMNS = [
    "product", "coffea", "varietal", "origin", "roasting", "decaf",
    "barcode", "format", "packaging", "retail_price", "cur_stock", "min_stock", "max_stock",
    "prov_taxid", "supplier", "prov_person", "prov_email", "prov_mobile", "prov_bankacc",
    "prov_address", "prov_country", "cost_price",
]

TROLLEY_COLUMNS = (
    ["product", "coffea", "varietal", "origin", "roasting", "dcafprocess",
     "barcode", "prodtype", "packaging", "base_price",
     "username", "reg_date", "reg_time", "user_passw", "client_name", "client_surn1", "client_surn2",
     "client_email", "client_mobile",
     "orderdate", "ordertime", "dliv_date", "dliv_time"]
    + ["bill_" + f for f in ADDRESS_FIELDS]
    + ["dliv_" + f for f in ADDRESS_FIELDS]
    + ["quantity", "payment_type", "payment_date", "payment_time", "card_company", "card_number",
       "card_holder", "card_expiratn"]
)

POSTS_RAW_COLUMNS = ["username", "post_date", "post_time", "barcode", "product", "score", "title", "text", "likes"]


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


STAGING_SCHEMAS = {
    "catalogue": text_schema(CATALOGUE_COLUMNS),
    "trolley": text_schema(TROLLEY_COLUMNS),
    "posts": text_schema(POSTS_RAW_COLUMNS),
}

S = StringType()
I = IntegerType()
TS = TimestampNTZType()
MONEY = DecimalType(12, 2)
COST = DecimalType(10, 2)
CARD = DecimalType(20, 0)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


REPLACEMENTS_SCHEMA = _struct(("taxid", S), ("barcode", S), ("orderdate", TS), ("status", S),
                              ("units", I), ("deldate", TS), ("payment", MONEY))

CLIENT_DELETIONS_SCHEMA = StructType([
    StructField("event_id", LongType(), True),
    StructField("username", S, True),
    StructField("requested_at", TS, True),
])

MODEL_SCHEMAS: dict[str, StructType] = {
    "varietals": _struct(("name", S)),
    "origins": _struct(("name", S)),
    "products": _struct(("product", S), ("coffea", S), ("varietal", S), ("origin", S), ("roast", S),
                        ("decaf", S)),
    "references": _struct(("barcode", S), ("product", S), ("format", S), ("pack_type", S),
                          ("pack_unit", S), ("quantity", I), ("price", MONEY), ("cur_stock", I),
                          ("min_stock", I), ("max_stock", I)),
    "providers": _struct(("taxid", S), ("name", S), ("person", S), ("email", S), ("mobile", I),
                         ("bankacc", S), ("address", S), ("country", S)),
    "supply_lines": _struct(("taxid", S), ("barcode", S), ("cost", COST)),
    "replacements": REPLACEMENTS_SCHEMA,
    "clients": _struct(("username", S), ("reg_datetime", TS), ("user_passw", S), ("name", S),
                       ("surn1", S), ("surn2", S), ("email", S), ("mobile", I), ("preference", S),
                       ("voucher", I), ("voucher_exp", TS)),
    "posts": _struct(("username", S), ("postdate", TS), ("barcode", S), ("product", S), ("score", I),
                     ("title", S), ("text", S), ("likes", I), ("endorsed", TS)),
    "anonyposts": _struct(("postdate", TS), ("barcode", S), ("product", S), ("score", I), ("title", S),
                          ("text", S), ("likes", I), ("endorsed", TS)),
    "orders_anonym": _struct(("orderdate", TS), ("contact", S), ("contact2", I), ("dliv_datetime", TS),
                             ("name", S), ("surn1", S), ("surn2", S),
                             *[("bill_" + f, S) for f in ADDRESS_FIELDS],
                             *[("dliv_" + f, S) for f in ADDRESS_FIELDS]),
    "lines_anonym": _struct(("orderdate", TS), ("contact", S), ("dliv_town", S), ("dliv_country", S),
                            ("barcode", S), ("price", MONEY), ("quantity", I), ("pay_type", S),
                            ("pay_datetime", TS), ("card_comp", S), ("card_num", CARD),
                            ("card_holder", S), ("card_expir", TS)),
    "client_addresses": _struct(("username", S), *[(f, S) for f in ADDRESS_FIELDS]),
    "client_cards": _struct(("cardnum", CARD), ("username", S), ("card_comp", S), ("card_holder", S),
                            ("card_expir", TS)),
    "orders_clients": _struct(("orderdate", TS), ("username", S), ("town", S), ("country", S),
                              ("dliv_datetime", TS), ("bill_town", S), ("bill_country", S),
                              ("discount", I)),
    "client_lines": _struct(("orderdate", TS), ("username", S), ("town", S), ("country", S),
                            ("barcode", S), ("price", MONEY), ("quantity", I), ("pay_type", S),
                            ("pay_datetime", TS), ("cardnum", CARD)),
}

# Table order of the model: parents before children.
MODEL_TABLES = list(MODEL_SCHEMAS)

PRIMARY_KEYS: dict[str, list[str]] = {
    "varietals": ["name"],
    "origins": ["name"],
    "products": ["product"],
    "references": ["barcode"],
    "providers": ["taxid"],
    "supply_lines": ["taxid", "barcode"],
    "replacements": ["taxid", "barcode", "orderdate"],
    "clients": ["username"],
    "posts": ["username", "postdate"],
    "anonyposts": ["postdate"],
    "orders_anonym": ["orderdate", "contact", "dliv_town", "dliv_country"],
    "lines_anonym": ["orderdate", "contact", "dliv_town", "dliv_country", "barcode"],
    "client_addresses": ["username", "town", "country"],
    "client_cards": ["cardnum"],
    "orders_clients": ["orderdate", "username", "town", "country"],
    "client_lines": ["orderdate", "username", "town", "country", "barcode"],
}

UNIQUE_KEYS: dict[str, list[str]] = {"references": ["product", "barcode"]}

# Columns declared NOT NULL besides the primary-key columns.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "products": ["product", "coffea", "varietal", "origin", "roast", "decaf"],
    "references": ["barcode", "product", "format", "pack_type", "pack_unit", "quantity", "price",
                   "cur_stock", "min_stock", "max_stock"],
    "providers": ["name", "person", "email", "mobile", "address", "country"],
    "supply_lines": ["cost"],
    "replacements": ["status", "units", "payment"],
    "clients": ["reg_datetime", "user_passw", "name", "surn1", "preference", "voucher"],
    "posts": ["product", "score", "text", "likes"],
    "anonyposts": ["product", "score", "text", "likes"],
    "orders_anonym": ["name", "surn1", "bill_waytype", "bill_wayname", "bill_zip", "bill_town",
                      "bill_country", "dliv_waytype", "dliv_wayname", "dliv_zip"],
    "lines_anonym": ["price", "quantity", "pay_type"],
    "client_lines": ["price", "quantity", "pay_type"],
    "client_addresses": ["waytype", "wayname", "zip"],
    "client_cards": ["cardnum", "username", "card_comp", "card_holder", "card_expir"],
    "orders_clients": ["bill_town", "bill_country"],
}

# Single-column foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("products", "varietal", "varietals", "name"),
    ("products", "origin", "origins", "name"),
    ("references", "product", "products", "product"),
    ("supply_lines", "barcode", "references", "barcode"),
    ("supply_lines", "taxid", "providers", "taxid"),
    ("posts", "username", "clients", "username"),
    ("lines_anonym", "barcode", "references", "barcode"),
    ("client_lines", "barcode", "references", "barcode"),
    ("client_addresses", "username", "clients", "username"),
    ("client_cards", "username", "clients", "username"),
    ("client_lines", "cardnum", "client_cards", "cardnum"),
]

# Composite foreign keys: (child table, child columns, parent table, parent columns).
COMPOSITE_KEYS = [
    ("replacements", ["taxid", "barcode"], "supply_lines", ["taxid", "barcode"]),
    ("posts", ["product", "barcode"], "references", ["product", "barcode"]),
    ("anonyposts", ["product", "barcode"], "references", ["product", "barcode"]),
    ("lines_anonym", ["orderdate", "contact", "dliv_town", "dliv_country"], "orders_anonym",
     ["orderdate", "contact", "dliv_town", "dliv_country"]),
    ("orders_clients", ["username", "town", "country"], "client_addresses", ["username", "town", "country"]),
    ("orders_clients", ["username", "bill_town", "bill_country"], "client_addresses",
     ["username", "town", "country"]),
    ("client_lines", ["orderdate", "username", "town", "country"], "orders_clients",
     ["orderdate", "username", "town", "country"]),
]

# Foreign keys whose rows are deleted with the last row they name; others forbid the deletion.
CASCADING_KEYS = [
    ("references", ["product"]),
    ("supply_lines", ["barcode"]),
    ("lines_anonym", ["orderdate", "contact", "dliv_town", "dliv_country"]),
    ("client_lines", ["orderdate", "username", "town", "country"]),
]

# Allowed one-letter codes: species (Arabica, Canephora, Liberica), roast
# (natural, high, blend), decaffeinated flag, item format and restocking status.
CODE_DOMAINS = [
    ("products", "coffea", ["A", "C", "L"]),
    ("products", "roast", ["N", "H", "B"]),
    ("products", "decaf", ["Y", "N"]),
    ("references", "format", ["C", "G", "P", "R", "B", "F"]),
    ("replacements", "status", ["D", "P", "F"]),
]

# Declared text lengths per column name, with per-table exceptions.
TEXT_WIDTHS = {
    "barcode": 15, "taxid": 10, "username": 30, "product": 50, "varietal": 30, "origin": 30,
    "pack_type": 10, "pack_unit": 10, "title": 50, "text": 2000, "email": 60, "contact": 60,
    "town": 45, "country": 45, "dliv_town": 45, "dliv_country": 45, "bill_town": 45,
    "bill_country": 45, "bill_door": 1, "dliv_door": 2, "door": 2, "zip": 5, "bill_zip": 5,
    "dliv_zip": 5, "card_comp": 15, "card_holder": 30, "pay_type": 15,
}
TEXT_WIDTH_OVERRIDES = {("products", "origin"): 15, ("varietals", "name"): 30, ("origins", "name"): 30,
                        ("providers", "name"): 35, ("clients", "name"): 35, ("orders_anonym", "name"): 35}

# Declared integer digits per column name, with per-table exceptions.
INTEGER_DIGITS = {"quantity": 2, "cur_stock": 5, "min_stock": 5, "max_stock": 5, "score": 1,
                  "mobile": 9, "units": 5}
INTEGER_DIGIT_OVERRIDES = {("references", "quantity"): 6}

# Declared decimal shapes (precision, scale) per column name.
DECIMAL_SHAPES = {"price": (12, 2), "cost": (10, 2), "cardnum": (20, 0), "card_num": (20, 0)}

# Values of columns that a new row leaves out; other omitted columns are NULL.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "references": {"cur_stock": 0, "min_stock": 5, "max_stock": 15},
    "replacements": {"status": "D"},
    "clients": {"voucher": 0},
    "orders_clients": {"discount": 0},
}
