"""Structured Streaming forms of the jobs: file and message-log sources,
exactly-once file sinks, bucketed and partition-committed outputs, keyed
snapshots and per-micro-batch lookups."""
