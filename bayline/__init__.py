"""bayline: car-park analytics on Apache Spark.

Batch and streaming jobs over the tables of a campus car-park system
(accounts, vehicles, car parks, bays, walk-in stays, advance bookings, the
stay change feed and the raw API request log).  Every job is a function of
DataFrames that returns a DataFrame; the optimizer plans the work.
"""

__all__ = ["session"]
