"""Streaming jobs that process all available data, stop, and later resume from their checkpoints.

Readings may arrive years late and must still count, so no job sets a watermark. Unbounded state is
therefore kept in date-partitioned tables rather than Spark's state store, and a micro-batch rewrites
only the dates it affects. Every update is idempotent, which gives exactly-once semantics.
"""
