"""Continuous jobs on Structured Streaming, sharing the batch operators."""
