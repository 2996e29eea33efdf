"""Locations: zip centroids, customer coordinates and shipping distances.

Geolocation holds many raw points per zip prefix, some unparseable and some
outside the country. A zip centroid is the mean of its valid points, summed as
exact decimals so the result does not depend on how points are partitioned.
Customers and sellers reach coordinates through their zip prefix; distances
are great-circle kilometres computed by Spark expressions. The centroid table
has one row per zip (bounded by the zip code space), so joins to it are
many-to-one and Spark may broadcast it once it has measured its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.geo import great_circle_km, in_country
from marketlake.functions.measures import percent, ratio
from marketlake.functions.parse import DECIMAL_PATTERN, parse_double
from marketlake.operators.dedup import keep_first
from marketlake.plans.gold import delivery_days, plan_silver
from marketlake.sources.raw import read_raw

COORDINATE_TYPE = "decimal(24,14)"
DISTANCE_TYPE = "decimal(30,9)"


def _exact_coordinate(raw: Column, parsed: Column) -> Column:
    """Exact decimal of a coordinate text (exponent forms go through the parsed double)."""
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(COORDINATE_TYPE)).otherwise(parsed.try_cast(COORDINATE_TYPE))


def _mean_coordinate(c: str) -> Column:
    return F.try_divide(F.sum(c).cast("decimal(30,14)"), F.count(c).cast("decimal(20,0)")).cast("double")


def valid_points(geolocation: DataFrame) -> DataFrame:
    """Geolocation points whose coordinates parse and lie inside the country."""
    lat, lng = parse_double("geolocation_lat"), parse_double("geolocation_lng")
    return geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        _exact_coordinate(F.col("geolocation_lat"), lat).alias("_lat"),
        _exact_coordinate(F.col("geolocation_lng"), lng).alias("_lng"),
        F.upper(F.trim(F.col("geolocation_state"))).alias("_state"),
        in_country(lat, lng).alias("_valid"),
    ).where(F.col("_valid"))


def build_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean valid point, point count and most frequent state per zip prefix."""
    points = valid_points(geolocation)
    centroids = points.groupBy("zip_code").agg(
        _mean_coordinate("_lat").alias("lat"),
        _mean_coordinate("_lng").alias("lng"),
        F.count(F.lit(1)).alias("points"),
    )
    # Most frequent state per zip, ties to the smallest: pre-counted per (zip, state).
    states = points.groupBy("zip_code", "_state").agg(F.count(F.lit(1)).alias("_n"))
    mode = states.groupBy("zip_code").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("_state").isNull().alias("_null"), F.col("_state").alias("state"))).alias("_m")
    )
    return centroids.join(mode.select("zip_code", F.col("_m.state").alias("state")), "zip_code")


def zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """zip_code, lat, lng of every zip prefix with a valid point."""
    points = valid_points(geolocation)
    return points.groupBy("zip_code").agg(_mean_coordinate("_lat").alias("lat"), _mean_coordinate("_lng").alias("lng"))


def customer_places(customers: DataFrame) -> DataFrame:
    """Per non-NULL customer_id: state and zip of its first row by person, city, state, zip."""
    rows = customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix"
    ).where(F.col("customer_id").isNotNull())
    return keep_first(rows, ["customer_id"])


def seller_places(sellers: DataFrame) -> DataFrame:
    """Per seller_id: state and zip of its first row by city, state, zip."""
    rows = sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")
    return keep_first(rows, ["seller_id"])


def build_customer_location_enrichment(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each customer with its zip prefix and that zip's centroid (NULL when it has none)."""
    places = customer_places(customers).select(
        "customer_id", F.col("customer_zip_code_prefix").alias("zip_code")
    )
    return places.join(zip_coordinates(geolocation), "zip_code", "left").select("customer_id", "zip_code", "lat", "lng")


def sales_with_distance(
    fact_sales: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Sales rows whose customer and seller both have a zip centroid, with the distance."""
    zips = zip_coordinates(geolocation)
    cust = customer_places(customers).select(
        "customer_id", F.col("customer_state").alias("destination_state"), F.col("customer_zip_code_prefix").alias("zip_code")
    ).join(zips.select("zip_code", F.col("lat").alias("_clat"), F.col("lng").alias("_clng")), "zip_code").drop("zip_code")
    sell = seller_places(sellers).select(
        "seller_id", F.col("seller_state").alias("origin_state"), F.col("seller_zip_code_prefix").alias("zip_code")
    ).join(zips.select("zip_code", F.col("lat").alias("_slat"), F.col("lng").alias("_slng")), "zip_code").drop("zip_code")
    joined = fact_sales.join(cust, "customer_id", "inner").join(sell, "seller_id", "inner")
    return joined.withColumn(
        "distance_km", great_circle_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng"))
    )


def build_shipping_distance_by_lane(
    fact_sales: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Mean seller-to-customer distance and freight per km for each state lane."""
    rows = sales_with_distance(fact_sales, customers, sellers, geolocation)
    with_freight = F.col("freight_value").isNotNull()
    # Distances are summed as exact decimals so totals do not depend on row order.
    km = F.col("distance_km").cast(DISTANCE_TYPE)
    agg = rows.groupBy("origin_state", "destination_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(km).alias("_km"),
        F.sum(F.when(with_freight, F.col("freight_value"))).alias("_freight"),
        F.sum(F.when(with_freight, km)).alias("_km_freight"),
    )
    return agg.select(
        "origin_state",
        "destination_state",
        "items",
        (F.col("_km").cast("double") / F.col("items")).alias("avg_distance_km"),
        F.when(
            F.col("_km_freight") != 0, F.col("_freight").cast("double") / F.col("_km_freight").cast("double")
        ).alias("freight_per_km"),
    )


# Distance bands in km: (label, lower bound inclusive); the last band is open.
DISTANCE_BANDS = (("0-100", 0), ("100-500", 100), ("500-1000", 500), ("1000-2000", 1000), ("2000+", 2000))


def distance_band(km: Column) -> Column:
    band = F.lit(DISTANCE_BANDS[0][0])
    for label, lower in DISTANCE_BANDS[1:]:
        band = F.when(km >= lower, label).otherwise(band)
    return band


def build_delivery_time_by_distance_band(
    fact_sales: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Delivery days and late share of delivered items by shipping-distance band."""
    delivered = fact_sales.where(F.col("actual_delivery").isNotNull() & F.col("order_date").isNotNull())
    rows = sales_with_distance(delivered, customers, sellers, geolocation).withColumn("_days", delivery_days())
    agg = rows.groupBy(distance_band(F.col("distance_km")).alias("band")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("_days").alias("_days_sum"),
        F.count_if("is_delayed").alias("_late"),
    )
    return agg.select(
        "band",
        "items",
        ratio(F.col("_days_sum"), F.col("items")).alias("avg_delivery_days"),
        percent(F.col("_late"), F.col("items")).alias("late_rate"),
    )


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centroid, valid point count and usual state of each zip prefix."""
    return build_zip_centroids(read_raw(spark, source_dir, "geolocation"))


def customer_location_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with the coordinates of their zip prefix."""
    return build_customer_location_enrichment(
        read_raw(spark, source_dir, "customers"), read_raw(spark, source_dir, "geolocation")
    )


def shipping_distance_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean distance and freight per km for each seller-state to customer-state lane."""
    s = plan_silver(spark, source_dir)
    return build_shipping_distance_by_lane(s.fact_sales, s.raw("customers"), s.raw("sellers"), s.raw("geolocation"))


def delivery_time_by_distance_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days and late share by distance band."""
    s = plan_silver(spark, source_dir)
    return build_delivery_time_by_distance_band(s.fact_sales, s.raw("customers"), s.raw("sellers"), s.raw("geolocation"))
