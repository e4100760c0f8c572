"""rfmkit: customer-value analytics on Spark.

From a ledger of retail invoice lines, rfmkit builds a per-customer
recency / frequency / monetary (RFM) profile scored into quartiles, assigns
marketing segments, produces the reports a marketing team acts on, and
estimates customer lifetime value under three models. Every operator is a
function from DataFrame to DataFrame, planned by Catalyst and run by Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
