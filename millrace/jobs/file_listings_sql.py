"""DuckDB reference queries for the ``file_listings`` jobs."""


def _snapshot_subquery(name: str) -> str:
    return f"(SELECT * FROM file_snapshots WHERE snapshot_name = '{name}')"


DIRECTORY_USAGE = f"""
SELECT directory, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       sum(size_bytes * replication)::BIGINT AS stored_bytes,
       count(*) FILTER (size_bytes < 134217728) AS small_files
FROM (SELECT *, unnest(list_distinct(['/'] || [
          left(file_path, i - 1) FOR i IN range(2, len(file_path) + 1) IF file_path[i] = '/'
      ])) AS directory
      FROM {_snapshot_subquery("s2")})
GROUP BY directory
"""

SNAPSHOT_CHANGES = f"""
WITH unmatched AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS directory
    FROM file_snapshots
    WHERE snapshot_name IN ('s1', 's2')
    QUALIFY count(*) OVER (PARTITION BY file_path) = 1
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_name, directory, checksum ORDER BY file_path
    ) AS pair_no
    FROM unmatched
)
SELECT coalesce(o.file_path, n.file_path) AS file_path,
       CASE WHEN o.file_path IS NULL THEN 'created' WHEN n.file_path IS NULL THEN 'deleted'
            ELSE 'renamed' END AS change,
       if(change = 'renamed', n.file_path, NULL) AS new_path
FROM (SELECT * FROM numbered WHERE snapshot_name = 's1') o
FULL JOIN (SELECT * FROM numbered WHERE snapshot_name = 's2') n USING (directory, checksum, pair_no)
UNION ALL
SELECT file_path, 'modified', NULL
FROM {_snapshot_subquery("s1")} o JOIN {_snapshot_subquery("s2")} n USING (file_path)
WHERE (o.size_bytes, o.replication, o.modified_at, o.checksum) IS DISTINCT FROM
      (n.size_bytes, n.replication, n.modified_at, n.checksum)
"""

BACKUP_PROBLEMS = f"""
SELECT file_path,
       CASE WHEN b.file_path IS NULL THEN 'missing' WHEN s.file_path IS NULL THEN 'extra'
            WHEN s.size_bytes <> b.size_bytes THEN 'size_mismatch'
            WHEN s.checksum IS NULL OR b.checksum IS NULL THEN 'unverified'
            WHEN s.checksum <> b.checksum THEN 'checksum_mismatch' END AS problem,
       s.size_bytes AS source_bytes, b.size_bytes AS backup_bytes
FROM {_snapshot_subquery("s2")} s FULL JOIN {_snapshot_subquery("backup")} b USING (file_path)
WHERE problem IS NOT NULL
"""
