"""Structured Streaming jobs: polling, dual writes, and materialized views of the live topic."""
