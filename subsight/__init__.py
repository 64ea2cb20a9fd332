"""subsight: subscription-commerce analytics on Spark.

Reports and reusable DataFrame operators over the raw tables of a
subscription shop (shoppers, orders, charges, subscriptions, cancellations,
pauses and a store-credit ledger). Everything runs as native Spark
DataFrame plans: joins, grouping, windows and aggregates that Catalyst
optimises and that scale out with the cluster.
"""

from subsight.session import build_session, ensure_utc
from subsight.sources.tables import Tables, load_tables

__all__ = ["Tables", "build_session", "ensure_utc", "load_tables"]
