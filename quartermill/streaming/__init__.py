"""Continuous ingestion with Structured Streaming.

Files can arrive months late and must still be processed, so streams have no watermarks and state
never expires. Unbounded state is therefore kept in the stored tables rather than a state store.
"""
