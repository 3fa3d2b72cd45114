"""Incremental file ingestion with Structured Streaming.

Each call processes the data that has arrived since its checkpoint and then stops, so it can be scheduled like a
batch job. Watermarks are not used because rows can arrive weeks or months late and must still be included.
"""
