"""Text standardisation of the cleaned tables.

Only NULL receives a default; an empty or all-space value trims to '' and
stays ''. Inner spaces and underscores are kept ('in transit' and
'in_transit' stay different statuses).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.functions.text import lower_trimmed, title_case, trimmed, upper_trimmed

DEFAULT_STORAGE = "ambient"
DEFAULT_PAYMENT_TERMS = "NET 30"
DEFAULT_CUSTOMS = "not_applicable"


def standardize_products(products: DataFrame) -> DataFrame:
    return products.withColumns({
        "product_name": trimmed("product_name"),
        "product_category": lower_trimmed("product_category"),
        "product_sub_category": lower_trimmed("product_sub_category"),
        "brand_name": upper_trimmed("brand_name"),
        "storage_requirement": F.coalesce(lower_trimmed("storage_requirement"),
                                          F.lit(DEFAULT_STORAGE)),
    })


def standardize_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.withColumns({
        "supplier_name": trimmed("supplier_name"),
        "supplier_category": lower_trimmed("supplier_category"),
        "supplier_country": upper_trimmed("supplier_country"),
        "supplier_city": F.trim(title_case("supplier_city")),
        "contract_status": lower_trimmed("contract_status"),
        "payment_terms": F.coalesce(upper_trimmed("payment_terms"), F.lit(DEFAULT_PAYMENT_TERMS)),
    })


def standardize_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumns({
        "order_status": lower_trimmed("order_status"),
        "shipping_mode": lower_trimmed("shipping_mode"),
        "carrier_name": upper_trimmed("carrier_name"),
        "customs_clearance_status": F.coalesce(lower_trimmed("customs_clearance_status"),
                                               F.lit(DEFAULT_CUSTOMS)),
    })
