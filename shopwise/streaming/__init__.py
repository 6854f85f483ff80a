"""Incremental jobs on Structured Streaming, and the changelog sink they write to."""
