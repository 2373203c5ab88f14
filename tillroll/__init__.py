"""Retail order analytics on Spark.

Reports over four store tables (customers, products, order lines and deliveries): revenue by
month, category and product; customer segments, first-purchase cohorts and repeat buying;
basket size and order value; on-time delivery; and demand by state and city.

Every report is a function from a :class:`~tillroll.sources.store.Store` (four DataFrames) to a
lazy DataFrame built from built-in Spark operators, so Catalyst plans, prunes and pushes down
the whole query and nothing runs until an action is called.
"""

from tillroll.sources.store import Store, load_store

__all__ = ["Store", "load_store"]
