"""Marketplace order analytics on Spark.

The package turns raw marketplace exports (orders, items, payments, reviews,
shoppers, products, sellers, geolocation and a category translation) into a
cleaned staging layer, a star schema with stable surrogate keys, condition
tables of flags and bands, reporting views, business reports and validation
checks. Every step is a lazy DataFrame plan; nothing is pulled to the driver.
"""

from souk.plans.lake import Lake

__all__ = ["Lake"]
