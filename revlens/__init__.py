"""revlens: Spark jobs for product-review analytics.

The package ranks each month's product categories by review volume, reports
their mean ratings, keeps a ratings store current through keyed upserts, and
moves review and catalog tables through envelope messages, CSV extracts and
file or topic streams. Every job is a DataFrame transform; I/O stays at the
edges so batch and streaming share the same logic.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
