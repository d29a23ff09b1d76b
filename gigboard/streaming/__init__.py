"""Structured Streaming jobs that ingest Parquet files from an input directory.

Rows can arrive days late and must not be dropped, so no stream uses a watermark. Each job produces the same final
result regardless of input order, batching or restarts.
"""
