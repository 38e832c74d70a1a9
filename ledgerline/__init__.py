"""ledgerline: an order ledger built on Spark.

The library turns a polled JSON order feed into a current-state order table,
keeps per-customer summaries in step with order changes, and collects each
order's receipt into a checksummed ledger with retries. Every step is a
DataFrame transformation; I/O lives in ``sources`` and the long-running jobs in
``plans`` and ``streaming``.
"""

__all__ = ["schemas", "session"]
