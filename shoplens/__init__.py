"""shoplens: Spark-native analytics for e-commerce behavior logs.

A behavior log records what users do on items: view (``pv``), favorite
(``fav``), add to cart (``cart``) and buy (``buy``).  The package turns such
logs into traffic, funnel, time-pattern, product and customer-value reports.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on a laptop sample or a
cluster reading the full log.
"""

__version__ = "0.1.0"
