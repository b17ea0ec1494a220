"""The user directory: look-ups, search, sorting, paging and vehicle lists.

Email equality ignores case (the schema declares no case-sensitive collation);
accents stay significant.  The password hash never leaves these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.functions.numbering import global_position

DIRECTORY_COLUMNS = ["user_id", "full_name", "email", "phone_number", "user_type"]
SORTABLE = ("user_id", "full_name", "email", "phone_number")


def list_users(users: DataFrame) -> DataFrame:
    """Id, name, email, phone and type for every account."""
    return users.select(*DIRECTORY_COLUMNS)


def lookup_users_by_email(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Accounts whose email equals a ``key`` ignoring case; misses get one NULL row.

    Several accounts can share an email in different case; each one matching
    gives its own row.
    """
    k = keys.select("key").distinct().withColumn("_k", F.lower(F.col("key")))
    u = users.select("user_id", "full_name", "email", "user_type", F.lower(F.col("email")).alias("_k"))
    joined = k.join(u, "_k", "left")
    return joined.select("key", F.col("user_id").isNotNull().alias("found"),
                         "user_id", "full_name", "email", "user_type")


def lookup_users_by_id(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Accounts by id; misses get one NULL row."""
    u = users.select(F.col("user_id").alias("key"), "user_id", "full_name", "email", "user_type")
    joined = keys.select("key").distinct().join(u, "key", "left")
    return joined.select("key", F.col("user_id").isNotNull().alias("found"),
                         "user_id", "full_name", "email", "user_type")


def search_users(users: DataFrame, term: str) -> DataFrame:
    """Rows whose id, lower-cased name or email, or phone contains ``term``.

    The term is lower-cased but not trimmed; the phone is compared as stored.
    This is a literal substring test, so ``%`` and ``_`` are ordinary characters.
    """
    if term == "":
        return list_users(users)
    t = F.lit(term.lower())
    hit = (F.col("user_id").cast("string").contains(t)
           | F.lower(F.col("full_name")).contains(t)
           | F.lower(F.col("email")).contains(t)
           | F.col("phone_number").contains(t))
    return list_users(users).filter(F.coalesce(hit, F.lit(False)))


def _sort_columns(keys):
    cols = []
    for column, direction in keys:
        if column not in SORTABLE:
            raise ValueError(f"cannot sort the directory by {column!r}")
        c = F.col(column)
        if column == "phone_number":
            c = F.coalesce(c, F.lit(""))
        # Binary collation orders strings by code point, case-sensitively.
        c = c.asc_nulls_first() if direction.lower().startswith("asc") else c.desc_nulls_last()
        cols.append(c)
    cols.append(F.col("user_id").asc())
    return cols


def sort_users(users: DataFrame, keys) -> DataFrame:
    """The directory with ``position``: rank by ``keys`` [(column, 'asc'|'desc')], ties by id."""
    df = users.select("user_id", "full_name", "email", "phone_number")
    return global_position(df, _sort_columns(keys))


def paginate_users(users: DataFrame, term: str, keys, page: int, size: int = 10) -> DataFrame:
    """One 1-based page of the searched, sorted directory, with the page count."""
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    matches = search_users(users, term).select("user_id", "full_name", "email", "phone_number")
    ranked = global_position(matches, _sort_columns(keys))
    # The page count is one number: count the matches once and attach it as a literal.
    total = matches.count()
    pages = -(-total // size)
    lo, hi = (page - 1) * size + 1, page * size
    return ranked.filter(F.col("position").between(lo, hi)).select(
        "user_id", "position", F.lit(pages).cast("bigint").alias("total_pages"))


def user_vehicles(vehicles: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Vehicle ids and plates of the given users (repeated keys count once)."""
    keys = user_keys.select("user_id")
    return vehicles.join(keys, "user_id", "left_semi").select("user_id", "vehicle_id", "license_plate")


def vehicle_quota(users: DataFrame, vehicles: DataFrame, limit: int = 4) -> DataFrame:
    """Vehicles per user, zero included, and whether the cap is reached."""
    counts = vehicles.groupBy("user_id").agg(F.count(F.lit(1)).alias("vehicle_count"))
    df = users.select("user_id").join(counts, "user_id", "left")
    n = F.coalesce(F.col("vehicle_count"), F.lit(0)).cast("bigint")
    return df.select("user_id", n.alias("vehicle_count"), (n >= F.lit(limit)).alias("at_limit"))
