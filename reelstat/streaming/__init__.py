"""Structured Streaming ingest of rating lines and incremental statistics."""

__all__ = [
           ]
