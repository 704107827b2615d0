"""Bulk loads of the export, and copies with layouts optimized for specific query patterns."""
