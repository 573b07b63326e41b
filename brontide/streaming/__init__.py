"""Structured Streaming versions of the batch loads.

Files can arrive days late and must still be processed, so the streams cannot use watermarks, and
Spark's state store would grow without bound. State is kept in partitioned tables instead, and each
micro-batch reads only the partitions it affects. All writes are idempotent: a batch either
overwrites its own partition or writes a new version of the partitions it merges into.

Every ``start_*`` function returns the running query. Without an ``interval``, the query processes
the available data and stops. With one, such as ``"15 seconds"``, it runs until it is stopped.
"""
