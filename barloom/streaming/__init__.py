"""Structured Streaming jobs for the live bar feed and the file inbox.

Corrections can arrive weeks late, so no watermark could safely evict streaming state. These jobs are therefore
stateless and persist what they need in the store. Each micro-batch reads and writes only the affected partitions,
and replaying a batch is idempotent.
"""
