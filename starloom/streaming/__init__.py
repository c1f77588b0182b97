"""Continuous loads with Structured Streaming.

Late-arriving rows must never be dropped, so watermarks cannot be used to evict Spark's state.
These loads keep their state in the stored tables instead, and merge each micro-batch into them.
"""
