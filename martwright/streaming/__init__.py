"""Structured Streaming jobs that keep stored tables up to date as source files arrive.

Rows can arrive weeks late and out of order, so no watermark could safely evict state. State is
instead kept in stored tables on shared storage, partitioned by ID range or month, and each
micro-batch reads only the affected partitions. A job restarted with the same `target` resumes
from its checkpoint.
"""
