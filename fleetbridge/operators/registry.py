"""Device registry and workspace lookups.

A device is the exact pair ``(area, device_id)``; nothing is trimmed or case
folded. The registry may list a device twice (a new address under a later
``seq``); lookups take the registration with the smallest ``seq`` so that
they stay predictable. The workspace holds a device's current batch; the
row with the smallest ``ws_id`` wins and a missing batch reads as ''.

Both dimensions are sized by the fleet, not by the traffic, so the joins
below are planned as broadcast joins when the planner's size estimate
stays under the broadcast threshold, and as shuffle joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVICE_KEY = ["area", "device_id"]


def registrations(devices: DataFrame) -> DataFrame:
    """One row per device: the registration with the smallest ``seq``."""
    first = F.min_by(F.struct("address", "version", "dialect", "profile", "seq", "reg_id"),
                     "seq")
    return (devices.groupBy(*DEVICE_KEY).agg(first.alias("r"))
            .select(*DEVICE_KEY, "r.address", "r.dialect", "r.profile",
                    F.coalesce(F.col("r.version"), F.lit(1)).cast("int").alias("version"),
                    F.col("r.seq").alias("reg_seq")))


def resolve_devices(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Attach address, dialect, profile and layout version; flag unknown devices."""
    regs = registrations(devices).withColumn("registered", F.lit(True))
    out = df.join(regs, DEVICE_KEY, "left")
    return out.withColumn("registered", F.coalesce(F.col("registered"), F.lit(False)))


def registered_only(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows of registered devices, with their registration attached."""
    return df.join(registrations(devices), DEVICE_KEY, "inner")


def unregistered(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows whose device is in no registry row."""
    return df.join(devices.select(*DEVICE_KEY), DEVICE_KEY, "left_anti")


def device_batches(workspace: DataFrame) -> DataFrame:
    """The current batch of each device with a workspace row."""
    return (workspace.groupBy(*DEVICE_KEY)
            .agg(F.min_by("order_no", "ws_id").alias("current_order_no")))


def current_batch(df: DataFrame, workspace: DataFrame, out: str = "order_no") -> DataFrame:
    """Attach each row's device batch as ``out``: '' when none or null."""
    joined = df.join(device_batches(workspace), DEVICE_KEY, "left")
    return (joined.withColumn(out, F.coalesce(F.col("current_order_no"), F.lit("")))
            .drop("current_order_no"))


def registry_conflicts(devices: DataFrame) -> DataFrame:
    """Devices registered more than once, with first and last addresses."""
    return (devices.groupBy(*DEVICE_KEY)
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.countDistinct("address").alias("addresses"),
                 F.min_by("address", "seq").alias("first_address"),
                 F.max_by("address", "seq").alias("last_address"))
            .filter(F.col("registrations") > 1))
