"""Composable DataFrame transformations, independent of storage paths and tables.

Repeated downloads can heavily skew the raw feed towards one ticker, so no operator partitions raw rows by
ticker. Rows are first deduplicated to one bar per ticker and day (:mod:`.bars`). This bounds each ticker's
series to about 37,000 rows per century, making it safe to partition windows by ticker.
"""
