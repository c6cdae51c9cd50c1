"""Range, default and date repairs.

Each repair is one ``withColumns`` call, so every new value is computed from
the values before the call: the order-date repair is simultaneous by
construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainstar.functions.dates import date_from_text

# Replacement values of the numeric repairs.
DEFAULT_LEAD_TIME_DAYS = 7
DEFAULT_WEIGHT_KG = "1.0"
DEFAULT_RATING = "3.0"
RATING_RANGE = (1, 5)
DEFAULT_RISK = 50
RISK_RANGE = (0, 100)
DEFAULT_ON_TIME_RATE = "0.85"
DEFAULT_MIN_ORDER_QUANTITY = 100
PROMISE_GRACE_DAYS = 7

ORDER_DATE_COLUMNS = ("order_date", "promised_delivery_date", "actual_delivery_date")


def _money(value) -> Column:
    return F.lit(str(value)).cast("decimal(18,4)")


def valid_or(value: Column, is_valid: Column, default: Column) -> Column:
    """``value`` where ``is_valid`` holds, else ``default``. A NULL value makes
    any comparison NULL, so it falls to the default too."""
    return F.when(is_valid, value).otherwise(default)


def valid_or_keep_null(value: Column, is_valid: Column, default: Column) -> Column:
    """Like ``valid_or`` but a NULL value stays NULL."""
    return F.when(value.isNull() | is_valid, value).otherwise(default)


def repair_product_numerics(products: DataFrame) -> DataFrame:
    """Cost and price must be >= 0 (else 0), lead time >= 0 (else 7 days) and
    weight > 0 (else 1.0 kg); NULL counts as invalid."""
    cost, price = F.col("unit_cost"), F.col("unit_price")
    lead, weight = F.col("lead_time_days"), F.col("weight_kg")
    return products.withColumns({
        "unit_cost": valid_or(cost, cost >= 0, _money(0)),
        "unit_price": valid_or(price, price >= 0, _money(0)),
        "lead_time_days": valid_or(lead, lead >= 0, F.lit(DEFAULT_LEAD_TIME_DAYS)),
        "weight_kg": valid_or(weight, weight > 0, _money(DEFAULT_WEIGHT_KG)),
    })


def repair_supplier_metrics(suppliers: DataFrame) -> DataFrame:
    """Rating must lie in [1, 5] (else 3.0) and risk in [0, 100] (else 50),
    bounds included, NULL kept; a NULL on-time rate becomes 0.85 and rates are
    not range-checked."""
    rating, risk = F.col("supplier_rating"), F.col("risk_score")
    return suppliers.withColumns({
        "supplier_rating": valid_or_keep_null(rating, rating.between(*RATING_RANGE),
                                              _money(DEFAULT_RATING)),
        "risk_score": valid_or_keep_null(risk, risk.between(*RISK_RANGE), F.lit(DEFAULT_RISK)),
        "on_time_delivery_rate": F.coalesce(F.col("on_time_delivery_rate"),
                                            _money(DEFAULT_ON_TIME_RATE)),
    })


def impute_min_order_quantity(suppliers: DataFrame) -> DataFrame:
    return suppliers.withColumn(
        "minimum_order_quantity",
        F.coalesce(F.col("minimum_order_quantity"), F.lit(DEFAULT_MIN_ORDER_QUANTITY)))


def repair_inventory_levels(inventory: DataFrame) -> DataFrame:
    """On-hand, allocated and in-transit stock floor at 0; NULL reads as 0."""
    return inventory.withColumns({
        name: F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0))
        for name in ("stock_on_hand", "stock_allocated", "stock_in_transit")
    })


def blank_to_null(df: DataFrame, columns: Sequence[str] = ORDER_DATE_COLUMNS) -> DataFrame:
    """The exact empty string '' becomes NULL; every other text is kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def order_guard() -> Column:
    """Rows the order repair touches: damage above the ordered quantity, a
    negative shipping cost, or both an order and a promised date. Reads the
    raw columns with '' treated as missing; a NULL comparison is false."""
    order_present = F.nullif(F.col("order_date"), F.lit("")).isNotNull()
    promised_present = F.nullif(F.col("promised_delivery_date"), F.lit("")).isNotNull()
    guard = ((F.col("quantity_damaged") > F.col("quantity_ordered"))
             | (F.col("shipping_cost") < 0)
             | (order_present & promised_present))
    return F.coalesce(guard, F.lit(False))


def type_and_repair_orders(orders: DataFrame, grace_days: int = PROMISE_GRACE_DAYS) -> DataFrame:
    """Type the three text dates and apply the guarded, single-pass repair.

    On a guarded row with an order date: a promised date before the order
    becomes order date + ``grace_days``; an actual date before the order takes
    the *old* promised date (even if that is NULL or early too); a NULL damaged
    quantity and a NULL shipping cost become 0. Excess damage and negative
    shipping costs mark a row but are never corrected. Everything is computed
    from the values before the repair.
    """
    guard = order_guard()
    od = date_from_text("order_date")
    pd_ = date_from_text("promised_delivery_date")
    ad = date_from_text("actual_delivery_date")
    fix = guard & od.isNotNull()
    return orders.withColumns({
        "order_date": od,
        "promised_delivery_date": F.when(fix & (pd_ < od), F.date_add(od, grace_days)).otherwise(pd_),
        "actual_delivery_date": F.when(fix & (ad < od), pd_).otherwise(ad),
        "quantity_damaged": F.when(guard, F.coalesce(F.col("quantity_damaged"), F.lit(0)))
                             .otherwise(F.col("quantity_damaged")),
        "shipping_cost": F.when(guard, F.coalesce(F.col("shipping_cost"), _money(0)))
                          .otherwise(F.col("shipping_cost")),
    })
