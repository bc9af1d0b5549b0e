"""Structured Streaming jobs. Each checkpoints to the store, so a restart neither loses nor duplicates rows.

Rows may arrive weeks late and must still be processed, so no job sets a watermark. State is kept in Spark's state
store or in stored tables, and each micro-batch writes only the rows it changed.
"""
