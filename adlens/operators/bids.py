"""What to bid: how likely a price wins, learned from won and lost bids.

A won bid shows the price that it took.  A lost one only shows that its own
price was too little, so it counts among the bids that a higher price might
still have won or lost (a Kaplan-Meier estimate of the price to pay).

Bids are summed by price first.  Running totals over the prices of a slot type
are made in two steps, within ranges of prices and over the ranges, so no task
gets all the prices of one type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import checkpoint_root


def _running(prices: DataFrame, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the type's prices up to each row's."""
    valued = prices.withColumn("_value", value)
    parts = Window.partitionBy("adspacetype").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each type and range.
    before = valued.groupBy("adspacetype", "part").agg(F.sum("_value").alias("_value")) \
        .select("adspacetype", "part", F.coalesce(F.sum("_value").over(parts), F.lit(0)).alias("_before"))
    inside = F.sum("_value").over(Window.partitionBy("adspacetype", "part").orderBy("price"))
    return valued.withColumn("_inside", inside).join(before, ["adspacetype", "part"]) \
        .withColumn(name, F.col("_before") + F.col("_inside")).drop("_value", "_inside", "_before")


def win_chance_by_price(events: DataFrame) -> DataFrame:
    """``(adspacetype, price, bids, wins, chance)`` for each price that won.

    ``bids`` are the type's bids, won or lost, that show this price or a higher
    one, ``wins`` those that won at exactly this price, and ``chance`` is the
    share of bids of this price that win.  Bids whose price is NULL, NaN,
    infinite or not above 0 are left out; a NULL type is 0.
    """
    checkpoint_root(events.sparkSession)
    won = F.coalesce(F.col("iswin") == 1, F.lit(False))
    price = F.when(won, F.col("winprice")).otherwise(F.col("bidprice"))
    bids = events.where("iseffective = 1 and isbilling = 1 and isbid = 1") \
        .select(F.coalesce("adspacetype", F.lit(0)).alias("adspacetype"), price.alias("price"), won.cast("int").alias("won"))
    summed = bids.where((F.col("price") > 0) & (F.col("price") < float("inf"))) \
        .groupBy("adspacetype", "price").agg(F.count(F.lit(1)).alias("shown"), F.sum("won").alias("wins"))
    # The ranges are sampled: fixed once, as they must not change between the steps.
    ranged = summed.repartitionByRange("adspacetype", "price").withColumn("part", F.spark_partition_id()).checkpoint()
    total = ranged.groupBy("adspacetype").agg(F.sum("shown").alias("total"))
    counted = _running(ranged, F.col("shown"), "upto").join(total, "adspacetype") \
        .withColumn("bids", F.col("total") - F.col("upto") + F.col("shown")).where("wins > 0").checkpoint()
    # The last price may have won all that are left: its factor is 0, which has no logarithm.
    lost = F.coalesce(F.log1p(-F.col("wins") / F.col("bids")), F.lit(0.0))
    chance = F.when(F.col("wins") == F.col("bids"), 1.0).otherwise(-F.expm1("logs"))
    return _running(counted, lost, "logs").select("adspacetype", "price", "bids", "wins", chance.alias("chance"))


# The same with one window for each type, as SQL over a view named bid_events.
WIN_CHANCE_BY_PRICE_SQL = """
WITH shown AS (
  SELECT coalesce(adspacetype, 0) AS adspacetype, coalesce(iswin = 1, false) AS won, CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price
  FROM bid_events WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1),
summed AS (
  SELECT adspacetype, price, count(*) AS shown, count(*) FILTER (WHERE won) AS wins
  FROM shown WHERE price > 0 AND isfinite(price) GROUP BY ALL),
counted AS (SELECT *, CAST(sum(shown) OVER (PARTITION BY adspacetype ORDER BY price DESC) AS BIGINT) AS bids FROM summed)
SELECT adspacetype, price, bids, CAST(wins AS BIGINT) AS wins,
  CAST(1 - product(1 - wins / bids) OVER (PARTITION BY adspacetype ORDER BY price) AS DOUBLE) AS chance
FROM counted WHERE wins > 0
"""
