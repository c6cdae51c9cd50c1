"""chainstar: a Spark-native supply-chain warehouse.

Raw ERP exports (products, suppliers, purchase orders, stock snapshots and
delivery incidents) are deduplicated, cleaned and repaired, then shaped into a
star schema (product, supplier and calendar dimensions around one order fact)
that answers volume, cost, margin, delivery-reliability and supplier-risk
questions by any dimension. Every step is a DataFrame transformation built from
Spark's own expressions, so Catalyst plans and Tungsten runs all of it.
"""

__version__ = "0.1.0"
