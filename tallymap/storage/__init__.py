"""Conventions for shared storage: scratch space, committed versions and tables loaded in batches."""
