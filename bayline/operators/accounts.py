"""What belongs together or changed among accounts: linked groups, plates alike, differences between extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.functions.components import connected_components


def plate_letters(plate):
    """A plate as it is compared: upper case, only A-Z and 0-9."""
    return F.regexp_replace(F.upper(plate), "[^A-Z0-9]", "")


def links_to_lowest(members: DataFrame) -> DataFrame:
    """One link per user to the lowest user with the same ``key``, instead of one per pair."""
    members = members.select("key", "user_id").distinct()
    lowest = members.groupBy("key").agg(F.min("user_id").alias("b"))
    return members.join(lowest, "key").select(F.col("user_id").alias("a"), "b").where("a <> b")


def linked_accounts(users: DataFrame, vehicles: DataFrame, reservations: DataFrame) -> DataFrame:
    """Accounts joined by a shared email, a shared plate or a booking with another's vehicle.

    ``group_id`` is the lowest account of the group; every account shows how many accounts and
    vehicles its group has.  Owners and bookers without an account link nothing.
    """
    accounts = users.select("user_id").distinct()
    owned = vehicles.select("vehicle_id", "user_id", "license_plate").join(accounts, "user_id", "left_semi")
    emails = users.select(F.lower("email").alias("key"), "user_id").where("key IS NOT NULL")
    plates = owned.select(plate_letters(F.col("license_plate")).alias("key"), "user_id").where("key <> ''")
    bookers = reservations.select("vehicle_id", F.col("user_id").alias("a")).distinct().join(
        accounts.withColumnRenamed("user_id", "a"), "a", "left_semi")
    booked = bookers.join(owned.select("vehicle_id", F.col("user_id").alias("b")), "vehicle_id").select("a", "b")
    groups = connected_components(links_to_lowest(emails).unionByName(links_to_lowest(plates)).unionByName(booked))
    member = accounts.join(groups.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("root", "user_id").alias("group_id"))
    sizes = member.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    fleets = owned.join(member, "user_id").select("group_id", "vehicle_id").distinct().groupBy("group_id").agg(
        F.count(F.lit(1)).alias("vehicles"))
    return (member.join(sizes.join(fleets, "group_id", "left"), "group_id")
            .select("user_id", "group_id", "accounts", F.coalesce("vehicles", F.lit(0).cast("bigint")).alias("vehicles")))


def one_error_apart(words: DataFrame, within: list[str]) -> DataFrame:
    """Pairs (``plate`` < ``similar_plate``) of different plates that one typing error tells apart.

    Replaced characters: both plates are equal with that place blotted out.  Added or missing
    ones: the longer is the shorter with one character taken out.  Both are joins on equal
    text, in which a key never has more plates than one place can have characters.  Only plates
    with equal ``within`` columns are compared.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("plate")))
    cut = words.select(*within, "plate", place.alias("i")).select(
        *within, "plate", F.expr("left(plate, i - 1)").alias("head"), F.expr("substr(plate, i + 1)").alias("tail"))
    blotted = cut.select(*within, "plate", F.concat("head", F.lit("*"), "tail").alias("key"))
    other = blotted.withColumnRenamed("plate", "similar_plate")
    replaced = blotted.join(other, [*within, "key"]).where("plate < similar_plate")
    shorter = cut.select(*within, F.col("plate").alias("longer"), F.concat("head", "tail").alias("plate")).distinct()
    added = shorter.join(words, [*within, "plate"]).select(
        *within, F.least("plate", "longer").alias("plate"), F.greatest("plate", "longer").alias("similar_plate"))
    return replaced.select(*within, "plate", "similar_plate").unionByName(added)


def similar_plates(vehicles: DataFrame) -> DataFrame:
    """Registered plates one typing error apart, how many vehicles have each, and whether one user owns both."""
    plates = vehicles.select("vehicle_id", "user_id", plate_letters(F.col("license_plate")).alias("plate")).where("plate <> ''")
    counts = plates.select("plate", "vehicle_id").distinct().groupBy("plate").agg(F.count(F.lit(1)).alias("vehicles"))
    pairs = one_error_apart(counts.select("plate"), [])
    # Looked for among each user's own plates, so owners of a common plate are never multiplied.
    own = one_error_apart(plates.select("user_id", "plate").distinct(), ["user_id"]).select(
        "plate", "similar_plate", F.lit(True).alias("own")).distinct()
    others = counts.select(F.col("plate").alias("similar_plate"), F.col("vehicles").alias("similar_vehicles"))
    return (pairs.join(counts, "plate").join(others, "similar_plate").join(own, ["plate", "similar_plate"], "left")
            .select("plate", "similar_plate", "vehicles", "similar_vehicles",
                    F.coalesce("own", F.lit(False)).alias("same_owner")))


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows added, deleted or changed between two extracts of one table, with their new values.

    ``changed_columns`` names what differs in an update; nulls equal only nulls.  Deleted rows have
    null values.  ``apply_changes`` turns the earlier extract into the later one.
    """
    values = [c for c in after.columns if c != key]
    old = before.select(F.col(key), F.lit(True).alias("_old"), *[F.col(c).alias(f"_old_{c}") for c in values])
    new = after.select(F.col(key), F.lit(True).alias("_new"), *values)
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in values]))
    both = old.join(new, key, "full").withColumns({"change": change, "_differing": differing})
    return both.where((F.col("change") != "update") | (F.size("_differing") > 0)).select(
        key, "change", F.when(F.col("change") == "update", F.col("_differing")).alias("changed_columns"), *values)


def apply_changes(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The later extract, from the earlier one and the changes since."""
    kept = before.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.where("change <> 'delete'").select(*before.columns))
