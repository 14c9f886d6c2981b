"""Which seller could have shipped an item over the shortest way."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.plans.reports import EARTH_RADIUS_KM, haversine_km

# Sellers this much farther than the nearest count as equally near.
TIE_KM = 0.001


def _distance(place: str, lat: Column | str = "c_lat", lng: Column | str = "c_lng") -> Column:
    return haversine_km(F.col(f"{place}_lat"), F.col(f"{place}_lng"), F.col(lat), F.col(lng))


def nearest_product_seller(sale_fact: DataFrame, seller_dim: DataFrame,
                           customer_history: DataFrame, geo_dim: DataFrame,
                           cell_degrees: float = 1.0) -> DataFrame:
    """For each sold item, the distance it was shipped and the nearest seller of its product.

    Any seller with a known location that sold the product at some time could have shipped it; of
    equally near ones the smallest seller_id is named.  Distances to unknown locations are NULL.

    Buyers are grouped into cells of ``cell_degrees`` first.  By the triangle inequality only
    sellers whose distance from a cell's centre is within the cell's width of the smallest one can
    be nearest to a buyer in it, so buyers are compared with those alone.
    """
    places = geo_dim.where(F.col("latitude").between(-90, 90)
                           & F.col("longitude").between(-180, 180))
    sellers = seller_dim.join(
        places.select(F.col("geolocation_key").alias("seller_geolocation_key"),
                      F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng")),
        "seller_geolocation_key").select("seller_key", "seller_id", "s_lat", "s_lng")
    buyers = customer_history.join(
        places.select(F.col("geolocation_key").alias("customer_geolocation_key"),
                      F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng")),
        "customer_geolocation_key").select(
            "customer_key", F.col("customer_geolocation_key").alias("place"), "c_lat", "c_lng")

    product = "durable_product_key"
    stock = (sale_fact.select(product, "seller_key").distinct().join(sellers, "seller_key")
             .groupBy(product, "s_lat", "s_lng").agg(F.min("seller_id").alias("seller_id")))
    wanted = (sale_fact.select(product, "customer_key").join(buyers, "customer_key")
              .groupBy(product, "place").agg(F.first("c_lat").alias("c_lat"),
                                             F.first("c_lng").alias("c_lng"))
              .withColumn("row", F.floor(F.col("c_lat") / cell_degrees))
              .withColumn("column", F.floor(F.col("c_lng") / cell_degrees)))
    cell = [product, "row", "column"]
    centres = wanted.select(cell).distinct().select(
        *cell, ((F.col("row") + 0.5) * cell_degrees).alias("m_lat"),
        ((F.col("column") + 0.5) * cell_degrees).alias("m_lng"))
    # No place in a cell is farther from its centre than half the diagonal at the equator.
    width = EARTH_RADIUS_KM * math.radians(cell_degrees) * math.sqrt(2)
    # A product with many sellers meets them in every cell.  Only the least distance is kept of these
    # pairs, and they are made a second time to be compared with it, so none has to be stored.
    least = (centres.join(stock, product).groupBy(*cell, "m_lat", "m_lng")
             .agg(F.min(_distance("s", "m_lat", "m_lng")).alias("least")))
    possible = (least.join(stock, product)
                .where(_distance("s", "m_lat", "m_lng") <= F.col("least") + width + 2 * TIE_KM)
                .select(*cell, "seller_id", "s_lat", "s_lng"))
    nearest = (wanted.join(possible, cell).withColumn("km", _distance("s"))
               .withColumn("least", F.min("km").over(Window.partitionBy(product, "place")))
               .where(F.col("km") <= F.col("least") + TIE_KM)
               .groupBy(product, "place").agg(F.min("km").alias("nearest_km"),
                                              F.min("seller_id").alias("nearest_seller_id")))
    return (sale_fact.select("order_id", "order_item_id", product, "seller_key", "customer_key")
            .join(sellers.drop("seller_id"), "seller_key", "left")
            .join(buyers, "customer_key", "left")
            .join(nearest, [product, "place"], "left")
            .select("order_id", "order_item_id", _distance("s").alias("distance_km"),
                    "nearest_km", "nearest_seller_id"))
