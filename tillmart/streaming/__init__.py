"""Structured Streaming versions of the batch loads.

Each job takes streaming DataFrames and a :class:`~tillmart.streaming.sink.LayerSink`, and returns the started
query. No job uses a watermark, so the stored result matches the batch job no matter how late a row arrives.
"""
