"""Structured Streaming jobs that process incoming monthly files and a feed of trip records.

Each job returns a stream writer with no trigger set. Pass it to ``runner.run_available_now`` to
process the available data and stop, or start it with a processing-time trigger to keep it running.

Late trips are never dropped, so there is no watermark to evict state. Spark's state store holds
only aggregates with a few rows per month. Larger state is kept in tables partitioned by month, and
each micro-batch touches only the partitions it has rows for.
"""
