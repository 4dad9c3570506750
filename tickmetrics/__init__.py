"""tickmetrics: market price feed analytics on Spark.

Landed API responses become topic records, topic records become an
append-only Parquet tick table, and the tick table feeds per-coin percent
changes, moving means, volatility, latest snapshots and gainer and loser
boards, for one lookback or replayed over the whole history.
"""

__version__ = "0.1.0"
