"""millstat: production, labour and data-quality analytics for recycling plants on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions grouped by family under
``millstat.operators``; ``millstat.plans`` wires them to the stored tables, and
``millstat.streaming`` keeps the tables current from arriving deliveries.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
