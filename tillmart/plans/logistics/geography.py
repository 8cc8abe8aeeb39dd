"""Zip prefix locations and the effect of shipping distance on freight cost and delivery time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, isnotnull, struct, upper, when

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import total
from tillmart.functions.geo import great_circle_km, is_valid_coordinate
from tillmart.functions.orders import delivery_days
from tillmart.operators.aggregates import most_frequent
from tillmart.operators.joins import lookup_join
from tillmart.operators.quantiles import exact_median
from tillmart.plans.relations import by_customer, join_order_lines, valid_orders
from tillmart.sources.scratch import materialize

ZIP = "zip_code_prefix"

# At seven decimal places, a bucket this wide has at most 100,000 distinct values, and an axis has 36,001 buckets.
_MEDIAN_CELL_DEGREES = Decimal("0.01")


def _valid_points(geolocation: DataFrame) -> DataFrame:
    points = geolocation.select(
        col("geolocation_zip_code_prefix").alias(ZIP),
        col("geolocation_lat").alias("lat"),
        col("geolocation_lng").alias("lng"),
        upper("geolocation_state").alias("state"),
    )
    return points.where(isnotnull(ZIP) & is_valid_coordinate("lat", "lng"))


def zip_centres(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's number of ``points`` and median ``lat`` and ``lng``, which are robust to outliers."""
    coordinates = _valid_points(geolocation).unpivot(
        ZIP, ["lat", "lng"], "axis", "degrees"
    )
    medians = exact_median(coordinates, [ZIP, "axis"], "degrees", _MEDIAN_CELL_DEGREES)
    axes = [
        F.max(when(col("axis") == axis, col("median"))).cast("double").alias(axis)
        for axis in ("lat", "lng")
    ]
    return medians.groupBy(ZIP).agg(F.max("value_count").alias("points"), *axes)


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return :func:`zip_centres` with the most frequent state for each prefix."""
    state_counts = _valid_points(geolocation).groupBy(ZIP, "state").count()
    states = state_counts.groupBy(ZIP).agg(
        most_frequent(col("state"), col("count")).alias("state_code")
    )
    return zip_centres(geolocation).join(states, ZIP)


def shipments(lines: DataFrame, orders: DataFrame, silver: LazyTables) -> DataFrame:
    """Join ``orders`` to their ``lines`` and add the ``distance_km`` from seller to customer."""
    centres = materialize(
        zip_centres(silver["geolocation"]).select(
            ZIP, struct("lat", "lng").alias("place")
        )
    )

    def geocode(entity: str) -> DataFrame:
        table = f"{entity}s"
        zip_column = f"{entity}_{ZIP}"
        addresses = silver[table].select(f"{entity}_id", col(zip_column).alias(ZIP))
        source = silver.source(table).withColumn(ZIP, col(zip_column).try_cast("int"))
        return (
            lookup_join(addresses, centres, ZIP, "inner", source)
            .drop(ZIP)
            .withColumnRenamed("place", f"{entity}_place")
        )

    lines_with_origin = lookup_join(
        lines, geocode("seller"), "seller_id", source=silver.source("order_items")
    )
    orders_with_destination = by_customer(orders, geocode("customer"), silver)
    distance = great_circle_km(col("seller_place"), col("customer_place"))
    return join_order_lines(
        orders_with_destination, lines_with_origin, silver
    ).withColumn("distance_km", distance)


def freight_by_distance(silver: LazyTables, band_km: int = 250) -> DataFrame:
    """Aggregate units, freight and mean delivery days of valid orders' lines by distance band (null if unknown)."""
    orders = valid_orders(silver).select(
        "order_id", "customer_id", delivery_days().alias("delivery_days")
    )
    band = (
        (floor(col("distance_km") / band_km) * band_km)
        .cast("int")
        .alias("distance_from_km")
    )
    return (
        shipments(silver["order_items"], orders, silver)
        .groupBy(band)
        .agg(
            count("*").alias("units"),
            total("freight_value").alias("freight"),
            avg("delivery_days").alias("avg_delivery_days"),
        )
    )
