"""Shared utilities for corpus operators: batching, tokenization, compact arrays and intermediate tables."""
