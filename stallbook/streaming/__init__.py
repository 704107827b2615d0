"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job sets a watermark, because late rows must never be dropped. Each micro-batch is a single store commit.
"""
