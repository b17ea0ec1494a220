"""Declared schemas of the car-park tables and their loaders.

Every table is read with an explicit schema, so a file whose columns drift
fails at read time instead of producing silently retyped columns, and the
Parquet reader can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("user_id", LONG), ("full_name", STR), ("phone_number", STR), ("email", STR),
    ("password_hash", STR), ("user_type", STR), ("mailing_list", STR),
    ("created_at", TS), ("updated_at", TS),
)
VEHICLES = _schema(("vehicle_id", LONG), ("user_id", LONG), ("license_plate", STR), ("created_at", TS))
LOCATIONS = _schema(
    ("location_id", LONG), ("name", STR), ("code", STR), ("total_spaces", INT), ("disabled", BOOL),
    ("disabled_reason", STR), ("hourly_rate", RATE), ("max_stay_hours", INT),
    ("created_at", TS), ("updated_at", TS),
)
SPACES = _schema(
    ("space_id", LONG), ("location_id", LONG), ("space_number", STR), ("is_disabled", BOOL),
    ("is_reserved", BOOL), ("reserved_until", TS), ("special_type", STR),
)
OCCUPANCY = _schema(
    ("occupancy_id", LONG), ("space_id", LONG), ("vehicle_id", LONG), ("time_in", TS), ("time_out", TS),
    ("payment_status", STR), ("amount_paid", MONEY), ("reference_number", STR),
)
RESERVATIONS = _schema(
    ("reservation_id", LONG), ("user_id", LONG), ("vehicle_id", LONG), ("location_id", LONG),
    ("space_id", LONG), ("space_number", STR), ("start_time", TS), ("end_time", TS),
    ("amount_paid", MONEY), ("reference_number", STR), ("payment_status", STR),
)
BOOKED_STAYS = _schema(
    ("booked_stay_id", LONG), ("space_id", LONG), ("vehicle_id", LONG), ("time_in", TS), ("time_out", TS),
)
STAY_CHANGES = _schema(
    ("change_seq", LONG), ("op", STR), ("changed_at", TS), ("received_at", TS),
    ("occupancy_id", LONG), ("space_id", LONG), ("vehicle_id", LONG), ("time_in", TS), ("time_out", TS),
    ("payment_status", STR), ("amount_paid", MONEY), ("reference_number", STR),
)
REQUEST_LOG = _schema(("seq", LONG), ("received_at", TS), ("method", STR), ("path", STR), ("body", STR))
FEEDBACK = _schema(
    ("feedback_id", LONG), ("user_id", LONG), ("email", STR), ("message", STR), ("status", STR),
    ("created_at", TS), ("updated_at", TS),
)
SAVED_CARDS = _schema(
    ("card_key", STR), ("user_id", LONG), ("card_type", STR), ("last4", STR), ("expiry", STR),
    ("saved_at", TS), ("removed_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "previous_users": USERS,
    "driver_vehicles": VEHICLES,
    "feedback": FEEDBACK,
    "parking_locations": LOCATIONS,
    "parking_spaces": SPACES,
    "parking_occupancy": OCCUPANCY,
    "parking_reservations": RESERVATIONS,
    "booked_stays": BOOKED_STAYS,
    "stay_changes": STAY_CHANGES,
    "request_log": REQUEST_LOG,
    "saved_cards": SAVED_CARDS,
}

# The seven tables of the relational schema, in declaration order.
CORE_TABLES = (
    "users", "driver_vehicles", "feedback", "parking_locations", "parking_spaces",
    "parking_occupancy", "parking_reservations",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """Where a file stream finds one table, be it a single Parquet file or a folder of them.

    A stream takes a plain path for a folder; as a pattern it may name a single file too.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def load_tables(spark: SparkSession, root: str, names=CORE_TABLES) -> dict[str, DataFrame]:
    """Read several tables at once; nothing is scanned until an action runs."""
    return {name: read_table(spark, root, name) for name in names}


def read_jdbc(spark: SparkSession, url: str, name: str, key: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 64,
              properties: dict | None = None) -> DataFrame:
    """Read one table from a relational database in parallel key ranges.

    With ``key`` and its bounds, the scan is split into ``partitions`` range
    queries so no single task pulls the whole table through one connection.
    The declared schema is applied on top, so types match the file reader.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in props.items():
        reader = reader.option(k, v)
    if key is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", key).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    df = reader.load()
    schema = SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
