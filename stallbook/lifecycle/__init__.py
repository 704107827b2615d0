"""Batch jobs whose results exactly match processing requests sequentially in ``seq`` order."""
