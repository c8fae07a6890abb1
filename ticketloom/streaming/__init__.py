"""Structured Streaming jobs that incrementally update stored results.

Records can arrive weeks late and must still be counted, so no job uses a watermark. State therefore
grows with the number of keys; use the RocksDB state store on a cluster (see `session`).
"""
