"""DuckDB SQL equivalents of the exactly reproducible parts of the queries in ``models``."""

HIT_ROLES = """
SELECT hit_id,
       CASE WHEN confirmed IS NULL THEN 'unlabelled' WHEN hit_id % 5 = 0 THEN 'test' ELSE 'train' END AS role
FROM gazetteer
"""
