"""martforge: order and order-line feeds to a star schema, sales marts and KPIs on Spark.

The library is a set of DataFrame-to-DataFrame functions. Raw feeds arrive as text,
are deduplicated (latest load wins), standardised and typed, then shaped into a
customer / product / calendar star around an order-line fact with exact decimal
revenue. Marts, KPIs, dashboard measures and data-quality checks sit on top.
"""

__version__ = "0.1.0"
