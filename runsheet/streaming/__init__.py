"""Streaming staging, loading and monitoring with exactly-once semantics across restarts."""
