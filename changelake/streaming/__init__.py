"""Structured Streaming jobs over the change log: replication, failure logs, state and counts."""
