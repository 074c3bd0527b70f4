"""Structured Streaming ingestion and incrementally updated tables.

Each function takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets the checkpoint location
and trigger. Sensor data can arrive days or years late, so no watermark is used to drop late rows.
"""
