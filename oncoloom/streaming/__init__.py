"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a ``DataStreamWriter`` with its checkpoint location
set. Choose a trigger and start it, or pass it to ``runner.run_available_now``. Every job can be
stopped and restarted at any time. None uses a watermark, because files may arrive weeks late and
must still be processed; use the RocksDB state store if the state exceeds executor memory.
"""
