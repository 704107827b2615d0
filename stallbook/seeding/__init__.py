"""Generate a synthetic export of any size for testing jobs or sizing a cluster.

Every value is derived from a hash of the row id, so the tables are generated in parallel without a shuffle and
are deterministic across clusters.
"""
