"""Structured Streaming jobs that keep persisted tables up to date.

Spark's state store holds running sums, latest values, deduplication state and unmatched join rows.
Arbitrarily late data must still be processed, so no watermark is used to evict that state.
"""
