"""Expected sales of the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

YEAR = 52
# Weeks whose mean is the current level of sales.
RECENT = 8


def _weekly_rates(weekly: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """week_start and the items expected then for each item sold in the year before ``start``.

    Expected items are the current level plus its yearly growth, times how far the same season
    stood above or below its surroundings a year earlier.  Without a year of history the season is
    left out, without two the growth.  There is one row per week, so the windows stay small.
    """
    first = F.lit(start)
    calendar = weekly.agg(F.min("week_start").alias("begin")).select(F.explode(F.sequence(
        "begin", F.date_add(first, 7 * (weeks - 1)), F.expr("interval 7 days"))).alias("week_start"))
    ahead = F.datediff("week_start", first) / 7
    past = calendar.join(weekly, "week_start", "left").select(
        "week_start", ahead.alias("ahead"),
        F.when(ahead < 0, F.coalesce("items", F.lit(0))).alias("items"))
    order = Window.orderBy("week_start")
    season = (F.avg("items").over(order.rowsBetween(-2, 2))
              / F.nullif(F.avg("items").over(order.rowsBetween(-YEAR // 2, YEAR // 2 - 1)), F.lit(0.0)))
    seasons = past.withColumn("season", season).withColumn(
        "season", F.coalesce(F.lag("season", YEAR).over(order), F.lit(1.0)))

    def over_weeks(total, column: str, begin: int, end: int = 0):
        inside = (F.col("ahead") >= begin) & (F.col("ahead") < end)
        return total(F.when(inside, F.col(column))).over(Window.partitionBy())

    level = over_weeks(F.sum, "items", -RECENT) / F.nullif(over_weeks(F.sum, "season", -RECENT), F.lit(0.0))
    whole_years = F.min("ahead").over(Window.partitionBy()) <= -2 * YEAR
    growth = F.when(whole_years, (over_weeks(F.avg, "items", -YEAR)
                                  - over_weeks(F.avg, "items", -2 * YEAR, -YEAR)) / YEAR).otherwise(0.0)
    since_level = F.col("ahead") + (RECENT + 1) / 2
    expected = F.greatest((level + growth * since_level) * F.col("season"), F.lit(0.0))
    year = F.nullif(over_weeks(F.sum, "items", -YEAR), F.lit(0))
    return seasons.select("week_start", "ahead", F.coalesce(expected / year, F.lit(0.0)).alias("rate")
                          ).where("ahead >= 0").drop("ahead")


def forecast_category_sales(sale_fact: DataFrame, product_dim: DataFrame, start: dt.date,
                            weeks: int = 12) -> DataFrame:
    """Items that each product category is expected to sell in each of the ``weeks`` weeks from
    ``start`` (a Monday), learned from the sales before.

    Level, growth and season come from all categories together, since most sell too few items a
    week to show their own; each category gets its share of the last year's items.
    """
    sold = (sale_fact.where(F.col("purchase_date_key") < F.lit(start))
            .groupBy("durable_product_key",
                     F.trunc("purchase_date_key", "week").alias("week_start"))
            .agg(F.count("*").alias("items"))
            .join(product_dim.select("durable_product_key", "category"), "durable_product_key",
                  "left")
            .groupBy("category", "week_start").agg(F.sum("items").alias("items")))
    rates = _weekly_rates(sold.groupBy("week_start").agg(F.sum("items").alias("items")), start, weeks)
    last_year = F.col("week_start") >= F.date_sub(F.lit(start), 7 * YEAR)
    shares = sold.groupBy("category").agg(
        F.coalesce(F.sum(F.when(last_year, F.col("items"))), F.lit(0)).alias("year_items"))
    coming = F.sequence(F.lit(start), F.date_add(F.lit(start), 7 * (weeks - 1)), F.expr("interval 7 days"))
    return (shares.withColumn("week_start", F.explode(coming))
            .join(F.broadcast(rates), "week_start")
            .select("category", "week_start",
                    (F.col("year_items") * F.col("rate")).alias("forecast_items")))
