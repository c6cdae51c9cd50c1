"""Business classifications used by the dimensions and the KPI cards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier labels and their upper bounds (exclusive): < 50 budget, < 250 mid-range.
BUDGET_TIER = "Budget Tier"
MID_RANGE_TIER = "Mid-Range Tier"
PREMIUM_TIER = "Premium Tier"
PRICE_BOUNDS = (50, 250)

# Margin profile labels and markup-on-cost thresholds (strictly above): 0.4 high, 0.15 medium.
HIGH_MARGIN = "High Margin Profile"
MEDIUM_MARGIN = "Medium Margin Profile"
LOW_MARGIN = "Low Margin Profile"
MARGIN_THRESHOLDS = ("0.4", "0.15")

# Risk category labels and their inclusive upper bounds: <= 25 low, <= 65 medium.
LOW_RISK = "Low Risk Tier"
MEDIUM_RISK = "Medium Risk Operational Tier"
HIGH_RISK = "High Strategic Risk Tier"
RISK_BOUNDS = (25, 65)

# Supplier tier labels and their inclusive lower bounds on the on-time rate.
GOLD_VENDOR = "Elite Gold Vendor"
SILVER_VENDOR = "Standard Silver Vendor"
BRONZE_VENDOR = "Restricted Bronze Vendor"
TIER_BOUNDS = ("0.96", "0.88")

# Supply-chain safety status labels; the index is below 0.25, below 0.5, or at least 0.5.
STATUS_EXCELLENT = "⚪ EXCELLENT OPTIMAL STATE"
STATUS_STABLE = "🟢 STABLE"
STATUS_HIGH_ALERT = "🔴 HIGH ALERT"
STATUS_BOUNDS = (0.25, 0.5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value: str) -> Column:
    return F.lit(value).cast("decimal(18,4)")


def price_tier(price="unit_price") -> Column:
    p = _col(price)
    low, high = PRICE_BOUNDS
    return (F.when(p < low, BUDGET_TIER)
            .when(p < high, MID_RANGE_TIER)
            .otherwise(PREMIUM_TIER))


def margin_category(price="unit_price", cost="unit_cost") -> Column:
    """Markup on cost compared exactly in decimals.

    ``price - cost > t * cost`` with ``cost > 0`` is the division-free form of
    ``(price - cost) / cost > t``: a markup of exactly 0.4 is not above 0.4, and a
    zero cost (no markup defined) falls to the low profile.
    """
    p, c = _col(price), _col(cost)
    high, medium = MARGIN_THRESHOLDS
    return (F.when((c > 0) & (p - c > _dec(high) * c), HIGH_MARGIN)
            .when((c > 0) & (p - c > _dec(medium) * c), MEDIUM_MARGIN)
            .otherwise(LOW_MARGIN))


def risk_category(score="risk_score") -> Column:
    """NULL scores fall through to the high-risk tier."""
    s = _col(score)
    low, medium = RISK_BOUNDS
    return (F.when(s <= low, LOW_RISK)
            .when(s <= medium, MEDIUM_RISK)
            .otherwise(HIGH_RISK))


def supplier_tier(rate="on_time_delivery_rate", of=None) -> Column:
    """Tier of a rate; with ``of``, of the share ``rate / of`` of two counts, compared exactly."""
    r = _col(rate)
    gold, silver = (_dec(b) if of is None else _dec(b) * _col(of) for b in TIER_BOUNDS)
    return (F.when(r >= gold, GOLD_VENDOR)
            .when(r >= silver, SILVER_VENDOR)
            .otherwise(BRONZE_VENDOR))


def safety_status(index="supply_chain_risk_index") -> Column:
    """Traffic light over the risk index; exactly 0.5 is a high alert, NULL stays NULL."""
    i = _col(index)
    excellent, stable = STATUS_BOUNDS
    return (F.when(i < excellent, STATUS_EXCELLENT)
            .when(i < stable, STATUS_STABLE)
            .when(i >= stable, STATUS_HIGH_ALERT))
