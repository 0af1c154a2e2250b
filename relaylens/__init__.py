"""relaylens: Spark analytics for cross-chain bridge relays.

Landed fill, deposit, block, transaction, price and quote records are joined
into one USD-valued fact table (``operators.enrich``), from which the reports
rank routes, compare relayers, study latency and fee bidding, and size and
allocate relayer capital.  Every operator is a ``DataFrame -> DataFrame``
function; ``plans`` holds the jobs that read a table folder and run them.
"""

__all__ = ["settings"]
