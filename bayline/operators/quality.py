"""Declared rules of the car-park schema, checked over whole tables.

The rules are stated once, as data, and every check is derived from them:
not-null columns, maximum text lengths, value domains, unique keys and
foreign keys.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.functions.rules import wall_clock
from bayline.session import write_and_read
from bayline.sources.tables import CORE_TABLES, SCHEMAS

# Columns declared NOT NULL (primary keys included).
NOT_NULL = {
    "users": ["user_id", "full_name", "phone_number", "email", "password_hash", "user_type", "mailing_list"],
    "driver_vehicles": ["vehicle_id", "user_id", "license_plate"],
    "feedback": ["feedback_id", "email", "message"],
    "parking_locations": ["location_id", "name", "code", "total_spaces", "hourly_rate"],
    "parking_spaces": ["space_id", "location_id", "space_number"],
    "parking_occupancy": ["occupancy_id", "space_id", "vehicle_id", "time_in"],
    "parking_reservations": ["reservation_id", "user_id", "vehicle_id", "location_id", "space_id",
                             "space_number", "start_time", "end_time", "amount_paid", "reference_number",
                             "payment_status"],
}

# Declared maximum lengths of text columns, in characters.
MAX_LENGTH = {
    "users": {"full_name": 100, "phone_number": 20, "email": 255, "password_hash": 255},
    "driver_vehicles": {"license_plate": 20},
    "feedback": {"email": 255},
    "parking_locations": {"name": 100, "code": 4, "disabled_reason": 255},
    "parking_spaces": {"space_number": 10},
    "parking_reservations": {"space_number": 10},
}

# Declared value domains (compared exactly).
DOMAINS = {
    "users": {"user_type": ("admin", "driver"), "mailing_list": ("Yes", "No")},
    "feedback": {"status": ("new", "in_progress", "resolved")},
    "parking_spaces": {"special_type": ("standard", "disabled", "electric", "family", "visitor")},
    "parking_occupancy": {"payment_status": ("unpaid", "paid", "free")},
    "parking_reservations": {"payment_status": ("unpaid", "paid")},
}

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("driver_vehicles", "user_id", "users", "user_id"),
    ("parking_spaces", "location_id", "parking_locations", "location_id"),
    ("parking_occupancy", "space_id", "parking_spaces", "space_id"),
    ("parking_occupancy", "vehicle_id", "driver_vehicles", "vehicle_id"),
    ("parking_reservations", "user_id", "users", "user_id"),
    ("parking_reservations", "vehicle_id", "driver_vehicles", "vehicle_id"),
    ("parking_reservations", "location_id", "parking_locations", "location_id"),
    ("parking_reservations", "space_id", "parking_spaces", "space_id"),
    ("feedback", "user_id", "users", "user_id"),
]

# Unique keys besides the primary key: (table, rule, key expressions).
UNIQUE_KEYS = [
    ("users", "unique_email", lambda: [F.lower(F.col("email"))]),
    ("driver_vehicles", "unique_plate", lambda: [F.lower(F.col("license_plate"))]),
    ("parking_locations", "unique_code", lambda: [F.col("code")]),
    ("parking_spaces", "unique_space_number", lambda: [F.col("location_id"), F.col("space_number")]),
]


def key_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def _report(df: DataFrame, table: str, rule) -> DataFrame:
    rule_col = rule if not isinstance(rule, str) else F.lit(rule)
    return df.select(F.lit(table).alias("table_name"),
                     F.col(key_column(table)).cast("string").alias("row_key"),
                     rule_col.alias("rule"))


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    """not_null, length and enum breaches found in one pass over the rows."""
    flags = []
    for c in NOT_NULL.get(table, []):
        flags.append(F.when(F.col(c).isNull(), F.lit("not_null")))
    for c, n in MAX_LENGTH.get(table, {}).items():
        flags.append(F.when(F.length(F.col(c)) > n, F.lit("length")))
    for c, values in DOMAINS.get(table, {}).items():
        flags.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.lit("enum")))
    if not flags:
        return None
    rules = F.filter(F.array(*flags), lambda x: x.isNotNull())
    exploded = df.select(F.col(key_column(table)), F.explode(rules).alias("_rule"))
    return _report(exploded, table, F.col("_rule"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table_name, row_key, rule) breach of the declared schema.

    Keys that stand in several rows and references to missing rows are found first, value by value.
    These are few, so the tables are then read for their rows without being sorted by key, where a
    value shared by very many rows would fill one task.
    """
    suspects = []
    for name in CORE_TABLES:
        key = key_column(name)
        suspects.append(tables[name].groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("_n"))
                        .filter(F.col("_n") > 1).select(F.lit(name).alias("rule"), "value"))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        values = tables[child].select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
        parents = tables[parent].select(F.col(parent_key).alias("value"))
        suspects.append(values.join(parents, "value", "left_anti").select(F.lit(f"{child}.{column}").alias("rule"), "value"))
    suspects = write_and_read(reduce(DataFrame.unionByName, suspects), "suspect-keys")

    def rows_with(name: str, column: str, rule: str) -> DataFrame:
        values = suspects.where(F.col("rule") == rule).select(F.col("value").alias(column))
        return tables[name].join(values, column, "left_semi")

    parts = []
    for name in CORE_TABLES:
        key = key_column(name)
        dup = (rows_with(name, key, name).distinct()
               .groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
        parts.append(_report(dup, name, "pk_duplicate"))
        row = _row_rules(tables[name], name)
        if row is not None:
            parts.append(row)
    for name, rule, keys in UNIQUE_KEYS:
        key = key_column(name)
        cols = keys()
        named = tables[name].select(key, *[c.alias(f"_u{i}") for i, c in enumerate(cols)])
        ukeys = [f"_u{i}" for i in range(len(cols))]
        clash = (named.filter(reduce(lambda a, b: a & b, [F.col(u).isNotNull() for u in ukeys]))
                 .groupBy(*ukeys).agg(F.min(key).alias("_a"), F.max(key).alias("_b")).filter(F.col("_a") < F.col("_b")))
        parts.append(_report(named.join(clash.select(*ukeys), ukeys, "left_semi"), name, rule))
    for child, column, _, _ in FOREIGN_KEYS:
        parts.append(_report(rows_with(child, column, f"{child}.{column}"), child, "fk"))
    return reduce(DataFrame.unionByName, parts).distinct()


def key_index(tables: dict[str, DataFrame]) -> DataFrame:
    """Who holds each primary and unique key: all that later batches need to know of these rows.

    ``holder`` tells rows with one key apart: the whole row for primary keys, since identical
    repeats are no breach, and the row's primary key for the others.
    """
    parts = []
    for name in CORE_TABLES:
        row_key = F.col(key_column(name)).cast("string")
        row = F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)
        keys = [("pk_duplicate", [F.col(key_column(name))], row)]
        keys += [(rule, columns(), row_key) for table, rule, columns in UNIQUE_KEYS if table == name]
        for rule, columns, holder in keys:
            complete = reduce(lambda a, b: a & b, [c.isNotNull() for c in columns])
            parts.append(tables[name].where(complete).select(
                F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                F.to_json(F.array(*[c.cast("string") for c in columns])).alias("key"),
                holder.alias("holder"), row_key.alias("row_key")))
    return reduce(DataFrame.unionByName, parts).distinct()


def check_new_rows(new: dict[str, DataFrame], index: DataFrame) -> DataFrame:
    """Breaches that a batch of new rows adds, given only the ``key_index`` of the rows before.

    Earlier rows are reported too if a new row makes their key a double one.  The index is read once
    and cut to the keys that the batch names, so only those take part in further joins.
    """
    key = ["table_name", "rule", "key"]
    mine = write_and_read(key_index(new), "new-keys")
    children = []
    for child, column, parent, _ in FOREIGN_KEYS:
        children.append(new[child].where(F.col(column).isNotNull()).select(
            F.lit(parent).alias("table_name"), F.lit("pk_duplicate").alias("rule"),
            F.to_json(F.array(F.col(column).cast("string"))).alias("key"),
            F.lit(child).alias("child"), F.col(key_column(child)).cast("string").alias("row_key")))
    children = write_and_read(reduce(DataFrame.unionByName, children).distinct(), "new-references")
    named = mine.select(*key).unionByName(children.select(*key)).distinct()
    before = write_and_read(index.join(named, key, "left_semi"), "named-keys")

    holders = (before.withColumn("old", F.lit(1)).unionByName(mine.withColumn("old", F.lit(0)))
               .groupBy(*key, "holder", "row_key").agg(F.max("old").alias("old")))
    held = holders.groupBy(*key).agg(F.count(F.lit(1)).alias("now"), F.sum("old").alias("then")).where("now > 1 AND now > then")
    doubled = holders.join(held, key).where("then < 2 OR (old = 0 AND rule <> 'pk_duplicate')")
    orphans = children.join(before.unionByName(mine).select(*key).distinct(), key, "left_anti").select(
        F.col("child").alias("table_name"), "row_key", F.lit("fk").alias("rule"))
    rows = [found for found in (_row_rules(new[name], name) for name in CORE_TABLES) if found is not None]
    return reduce(DataFrame.unionByName, [doubled.select("table_name", "row_key", "rule"), orphans, *rows]).distinct()


# When rows of a table came to be; the others count as old.
ARRIVAL = {"users": "created_at", "driver_vehicles": "created_at", "feedback": "created_at", "parking_locations": "created_at",
           "parking_occupancy": "time_in", "parking_reservations": "start_time"}


def split_by_arrival(tables: dict[str, DataFrame], since: datetime) -> tuple[dict, dict]:
    """The rows of each table from before ``since`` and those from then on."""
    late = {name: F.coalesce(F.col(ARRIVAL[name]) >= wall_clock(since), F.lit(False)) if name in ARRIVAL else F.lit(False)
            for name in tables}
    return ({name: df.where(~late[name]) for name, df in tables.items()},
            {name: df.where(late[name]) for name, df in tables.items()})


def load_summary(df: DataFrame, table: str) -> DataFrame:
    """rows, repeated, null_key and bad_enum counts of one table in one grouped pass."""
    key = key_column(table)
    bad = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), 1).otherwise(0)
           for c, values in DOMAINS.get(table, {}).items()]
    bad_enum = reduce(lambda a, b: a + b, bad) if bad else F.lit(0)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("repeated"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_key"),
        F.sum(bad_enum * F.col("_n")).alias("bad_enum"))
    return totals.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations"))
        for r in ("rows", "repeated", "null_key", "bad_enum")])).alias("r")).select("table_name", "r.*")


def load_parking_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and rule: rows read, repeated rows, null keys, out-of-domain values."""
    return reduce(DataFrame.unionByName, [load_summary(tables[name], name) for name in CORE_TABLES])


def out_of_domain_rows(df: DataFrame, table: str) -> DataFrame | None:
    """Rows with a value outside a declared domain, tagged ``bad_enum``."""
    conds = [F.col(c).isNotNull() & ~F.col(c).isin(*values) for c, values in DOMAINS.get(table, {}).items()]
    if not conds:
        return None
    return df.filter(reduce(lambda a, b: a | b, conds)).withColumn("rule", F.lit("bad_enum"))
