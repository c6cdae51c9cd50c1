"""Prices in force: each order takes the latest price revision on or before its date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainstar.functions.dates import date_from_text
from chainstar.operators.dedup import keep_first
from chainstar.operators.joins import SPREAD_KEY, spread_match, spread_null_key


def price_periods(price_list: DataFrame) -> DataFrame:
    """``price_id, price_date, price_end, listed_cost, listed_price`` of every revision.

    A revision holds from its date until the day before the product's next one;
    ``price_end`` is that next date, NULL for the last. Of several revisions of a
    product and day the first loaded counts. Revisions without a date are left out,
    and amounts that are negative or NULL are 0.
    """
    dated = price_list.withColumn("price_date", date_from_text("effective_date")).where("price_date is not null")
    # At most one row per day is left of a product, so its window stays small.
    following = F.lead("price_date").over(Window.partitionBy("product_id").orderBy("price_date"))

    def amount(name):
        return F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("decimal(18,4)")

    return keep_first(dated, ["product_id", "price_date"]).select(
        F.col("product_id").alias("price_id"), "price_date", following.alias("price_end"),
        amount("unit_cost").alias("listed_cost"), amount("unit_price").alias("listed_price"))


def with_prices_in_force(orders: DataFrame, price_list: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Add ``price_date``, ``listed_cost`` and ``listed_price`` to orders, NULL without a revision.

    ``order_dates`` has one column, dates that span those of the orders. Every
    revision is listed under each month in which it holds, and orders look theirs up
    by product and month. So an order meets the few revisions of one month, and the
    orders of a hot product are spread over all months. Periods don't overlap, hence
    no order is repeated.
    """
    day = order_dates.columns[0]
    span = order_dates.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    last_day = F.least(F.date_sub("price_end", 1), F.greatest(span["last"], F.col("price_date")))
    first_month = F.trunc(F.greatest("price_date", span["first"]), "MM")
    months = F.sequence(first_month, F.trunc(last_day, "MM"), F.expr("interval 1 month"))
    listed = (price_periods(price_list)
              .withColumn("_month", F.explode(F.when(first_month <= last_day, months))))
    orders = spread_null_key(orders, "product_id", salt=("order_id",))
    match = (spread_match(orders, listed, "product_id", "price_id")
             & (F.trunc("order_date", "MM") == F.col("_month"))
             & (F.col("order_date") >= F.col("price_date"))
             & (F.col("price_end").isNull() | (F.col("order_date") < F.col("price_end"))))
    return orders.join(listed, match, "left").drop("price_id", "price_end", "_month", SPREAD_KEY)
