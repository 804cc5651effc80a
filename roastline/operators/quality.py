"""Audits of the model's declared constraints, and table profiles.

Parquet enforces no key, NOT NULL, foreign key or check, so these jobs find
the violations instead. Every audit returns rows of
``(table_name, rule, row_key, n_rows)``: ``row_key`` is the offending row's
primary-key values as text joined by ``|`` (NULL as empty text, timestamps as
``yyyy-MM-dd HH:mm:ss``), and ``n_rows`` counts the rows of that key that
break the rule. An empty result means no violation.

Row-level rules of one table are evaluated in a single scan: each row emits
the names of the rules it breaks, and one aggregate counts them. Only keys
need a shuffle (a group-by for duplicates, an anti-join for orphans).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from roastline.schema import (
    CODE_DOMAINS, COMPOSITE_KEYS, DECIMAL_SHAPES, FOREIGN_KEYS, INTEGER_DIGIT_OVERRIDES, INTEGER_DIGITS,
    MODEL_SCHEMAS, MODEL_TABLES, PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_WIDTH_OVERRIDES, TEXT_WIDTHS, UNIQUE_KEYS,
)

VIOLATION_SCHEMA = StructType([
    StructField("table_name", StringType(), False), StructField("rule", StringType(), False),
    StructField("row_key", StringType(), False), StructField("n_rows", LongType(), False)])


def _as_text(name: str, dtype) -> Column:
    c = F.col(name)
    if isinstance(dtype, TimestampNTZType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def row_key(table: str, df: DataFrame) -> Column:
    """The primary-key values of a row as ``a|b|c`` text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("|", *[_as_text(c, types[c]) for c in PRIMARY_KEYS[table]])


def _count_violations(table: str, rows: DataFrame) -> DataFrame:
    """Rows of (rule, row_key) per offending row -> one row per (rule, row_key) with its count."""
    return rows.groupBy("rule", "row_key").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table_name"), "rule", "row_key", "n_rows")


def _union(spark, parts: list[DataFrame | None]) -> DataFrame:
    parts = [p for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def audit_keys(model: dict[str, DataFrame]) -> DataFrame:
    """Primary-key duplicates ('pk') and references rows sharing (product, barcode) ('unique')."""
    parts = []
    for table in MODEL_TABLES:
        df = model[table]
        keys = PRIMARY_KEYS[table]
        dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("pk").alias("rule"),
                                row_key(table, df).alias("row_key"), "n_rows"))
    parts.append(audit_keys_unique(model))
    return _union(model["references"].sparkSession, parts)


def audit_keys_unique(model: dict[str, DataFrame]) -> DataFrame:
    """Rows sharing a declared unique key ('unique'), reported under their primary key."""
    parts = []
    for table, ukeys in UNIQUE_KEYS.items():
        df = model[table]
        shared = df.groupBy(*ukeys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(shared.groupBy(row_key(table, df).alias("row_key")).agg(
            F.sum("_n").cast("bigint").alias("n_rows")).select(
            F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), "row_key", "n_rows"))
    return _union(model["references"].sparkSession, parts)


def audit_not_null(model: dict[str, DataFrame]) -> DataFrame:
    """NULL in a primary-key or required column ('not_null:<column>')."""
    return _broken_row_rules(model, "not_null")


def _orphans(model: dict[str, DataFrame], child: str, cols: list[str], parent: str, pcols: list[str]) -> DataFrame:
    """Rows of ``child`` whose complete key no ``parent`` row has.

    Distinct keys are compared first, so a key of many rows is joined once;
    rows are looked up only for the keys that are missing.
    """
    df = model[child]
    parents = model[parent].select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)]).dropna().distinct()
    missing = df.select(*cols).dropna().distinct().join(parents, cols, "left_anti")
    return _count_violations(child, df.join(missing, cols, "left_semi").select(
        F.lit(f"fk:{child}.{','.join(cols)}").alias("rule"), row_key(child, df).alias("row_key")))


def audit_foreign_keys(model: dict[str, DataFrame]) -> DataFrame:
    """Orphans under the single-column foreign keys ('fk:<table>.<column>'); NULL passes."""
    return _union(model["references"].sparkSession, [_orphans(model, c, [col], p, [pcol]) for c, col, p, pcol in FOREIGN_KEYS])


def audit_composite_keys(model: dict[str, DataFrame]) -> DataFrame:
    """Orphans under the composite foreign keys ('fk:<table>.<c1>,<c2>'); any NULL part passes."""
    return _union(model["references"].sparkSession, [_orphans(model, *key) for key in COMPOSITE_KEYS])


def audit_code_domains(model: dict[str, DataFrame]) -> DataFrame:
    """Coded values outside their allowed sets ('domain:<column>'); NULL passes."""
    return _broken_row_rules(model, "domain")


def audit_score_range(model: dict[str, DataFrame]) -> DataFrame:
    """Review scores outside 0 to 5 ('score_range'); NULL passes."""
    return _broken_row_rules(model, "score_range")


def audit_client_contact(model: dict[str, DataFrame]) -> DataFrame:
    """Clients with neither an e-mail nor a mobile ('contact')."""
    return _broken_row_rules(model, "contact")


def audit_card_payments(model: dict[str, DataFrame]) -> DataFrame:
    """Card payments without their card details ('card_payment'); only letter case is ignored."""
    return _broken_row_rules(model, "card_payment")


def audit_widths(model: dict[str, DataFrame]) -> DataFrame:
    """Values longer or larger than the declared widths ('width:<column>')."""
    return _broken_row_rules(model, "width")


def _width_rules(table: str, schema: StructType) -> list[tuple[str, Column]]:
    rules = []
    for field in schema.fields:
        name, dtype = field.name, field.dataType
        c = F.col(name)
        if isinstance(dtype, StringType):
            width = TEXT_WIDTH_OVERRIDES.get((table, name), TEXT_WIDTHS.get(name))
            if width is not None:
                rules.append((f"width:{name}", F.length(c) > width))
        elif isinstance(dtype, (IntegerType, LongType)):
            digits = INTEGER_DIGIT_OVERRIDES.get((table, name), INTEGER_DIGITS.get(name))
            if digits is not None:
                rules.append((f"width:{name}", F.abs(c.cast("bigint")) >= F.lit(10 ** digits)))
        elif isinstance(dtype, DecimalType) and name in DECIMAL_SHAPES:
            p, s = DECIMAL_SHAPES[name]
            rules.append((f"width:{name}", c.isNotNull() & c.try_cast(f"decimal({p},{s})").isNull()))
    return [(n, F.coalesce(t, F.lit(False))) for n, t in rules]


def row_rules(table: str) -> list[tuple[str, Column]]:
    """Every row-level rule of one table and whether a row breaks it: required columns, codes, scores, contact, cards and widths."""
    cols = list(dict.fromkeys(PRIMARY_KEYS[table] + REQUIRED_COLUMNS.get(table, [])))
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in cols]
    rules += [(f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
              for t, c, allowed in CODE_DOMAINS if t == table]
    if table in ("posts", "anonyposts"):
        rules.append(("score_range", (F.col("score") < 0) | (F.col("score") > 5)))
    if table == "clients":
        rules.append(("contact", F.col("email").isNull() & F.col("mobile").isNull()))
    is_card = F.upper(F.col("pay_type")) == F.lit("CREDIT CARD")
    if table == "client_lines":
        rules.append(("card_payment", is_card & F.col("cardnum").isNull()))
    if table == "lines_anonym":
        rules.append(("card_payment", is_card & (F.col("card_comp").isNull() | F.col("card_num").isNull()
                                                 | F.col("card_holder").isNull() | F.col("card_expir").isNull())))
    return rules + _width_rules(table, MODEL_SCHEMAS[table])


def _broken_row_rules(model: dict[str, DataFrame], kind: str | None = None) -> DataFrame:
    """Violations of row-level rules, or of one ``kind`` of them: one scan per table, one aggregate for all."""
    rows = []
    for t in MODEL_TABLES:
        rules = [r for r in row_rules(t) if kind in (None, r[0].split(":")[0])]
        if rules:
            broken = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in rules]), lambda x: x.isNotNull())
            rows.append(model[t].select(F.lit(t).alias("table_name"), row_key(t, model[t]).alias("row_key"),
                                        broken.alias("_rules")).where(F.size("_rules") > 0))
    exploded = reduce(DataFrame.unionByName, rows).select("table_name", F.explode("_rules").alias("rule"), "row_key")
    return exploded.groupBy("table_name", "rule", "row_key").agg(F.count(F.lit(1)).alias("n_rows"))


def audit_snapshot(model: dict[str, DataFrame]) -> DataFrame:
    """Every audit over the model in one job; each violation appears once."""
    return _union(model["references"].sparkSession, [
        audit_keys(model), audit_foreign_keys(model), audit_composite_keys(model), _broken_row_rules(model)])


def profile_tables(model: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, position, row count, NULL count and distinct count.

    The distinct count treats NULL as one value when present. Every table is
    scanned once into (column, value) rows, which are counted per value and then
    per column, so a column of any number of values is spread over all tasks.
    """
    columns, values = [], []
    for table in MODEL_TABLES:
        fields = model[table].schema.fields
        columns += [(table, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(fields)]
        values.append(model[table].select(F.lit(table).alias("table_name"), F.posexplode(
            F.array(*[F.col(f.name).cast("string") for f in fields])).alias("_at", "_value")))
    per_value = reduce(DataFrame.unionByName, values).groupBy("table_name", "_at", "_value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("table_name", (F.col("_at") + 1).alias("position")).agg(
        F.sum("_n").alias("n_rows"), F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("n_null"),
        F.count(F.lit(1)).alias("n_distinct"))
    described = model[MODEL_TABLES[0]].sparkSession.createDataFrame(
        columns, "table_name string, column_name string, data_type string, position int")
    return described.join(per_column, ["table_name", "position"], "left").select(
        "table_name", "column_name", "data_type", "position",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_distinct")])


# Declared text format of each checked staging column: one of
# date, time, price, integer, number, expiry, packaging.
STAGING_FORMATS = {
    "catalogue": {"retail_price": "price", "cost_price": "price", "cur_stock": "integer", "min_stock": "integer",
                  "max_stock": "integer", "prov_mobile": "integer", "packaging": "packaging"},
    "trolley": {"reg_date": "date", "reg_time": "time", "orderdate": "date", "ordertime": "time",
                "dliv_date": "date", "dliv_time": "time", "payment_date": "date", "payment_time": "time",
                "base_price": "price", "quantity": "number", "client_mobile": "integer",
                "card_number": "integer", "card_expiratn": "expiry", "packaging": "packaging"},
    "posts": {"post_date": "date", "post_time": "time", "score": "integer", "likes": "integer"},
}


def _parses(kind: str, c: Column) -> Column:
    from roastline.functions import parse as P
    if kind == "date":
        return P.timestamp_from_text(c).isNotNull()
    if kind == "time":
        return P.timestamp_from_text(F.lit("2000/01/01"), c).isNotNull()
    if kind == "price":
        return P.price(c, 38, 2).isNotNull()
    if kind == "integer":
        return c.rlike(P.INTEGER_PATTERN)
    if kind == "number":
        return P.rounded_int(c).isNotNull()
    if kind == "expiry":
        return P.card_expiry(c).isNotNull()
    if kind == "packaging":
        return c.rlike(r"^[^ ]+ [^ ]+ .+$")
    raise ValueError(kind)


def staging_parse_failures(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per staging table and column: values present but failing their declared format.

    Values are cleaned first (trailing blanks removed, blank as NULL); NULL
    is not a failure. Each table is scanned once; ``example`` is the smallest
    failing value by code point.
    """
    from roastline.functions.text import clean
    parts = []
    for table, formats in STAGING_FORMATS.items():
        df = feeds[table]
        entries = []
        for col, kind in formats.items():
            v = clean(col)
            failed = v.isNotNull() & ~_parses(kind, v)
            entries.append(F.struct(F.lit(col).alias("column_name"), F.when(failed, v).alias("bad")))
        rows = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e.bad").isNotNull())
        parts.append(rows.groupBy(F.col("e.column_name").alias("column_name")).agg(
            F.count(F.lit(1)).alias("n_failed"), F.min("e.bad").alias("example")).select(
            F.lit(table).alias("table_name"), "column_name", "n_failed", "example"))
    return reduce(DataFrame.unionByName, parts)
