"""Reference SQL for the listing and manifest operators, over views named ``lake_files`` and ``processed_files``.

Each statement states in plain SQL what the DataFrame operator of the same
name in :mod:`lakeprofile.sources.listing` returns for a lake rooted at
``lake/``; the tests run both and compare.
"""

# Readable data files: not empty, and no file or folder below the table starting with '.' or '_'.
LIST_TABLE_FILES_SQL = """
SELECT path,
       split_part(path, '/', 2) AS system_name,
       split_part(path, '/', 3) AS table_name,
       size_bytes,
       modified_at
FROM lake_files
WHERE size_bytes > 0
  AND len(string_split(path, '/')) > 3
  AND NOT regexp_matches(path, '^[^/]*/[^/]*/[^/]*/(.*/)?[._][^/]*$')
"""

DISCOVER_TABLES_SQL = f"""
SELECT system_name, table_name,
       'lake/' || system_name || '/' || table_name AS table_path,
       CAST(count(*) AS BIGINT) AS n_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM ({LIST_TABLE_FILES_SQL}) f
GROUP BY system_name, table_name
"""

NEW_FILES_SQL = f"""
SELECT f.* FROM ({LIST_TABLE_FILES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.path = f.path)
"""

ORPHAN_MANIFEST_ENTRIES_SQL = """
SELECT p.path, p.run_id FROM processed_files p
WHERE NOT EXISTS (SELECT 1 FROM lake_files l WHERE l.path = p.path)
"""

FILE_BACKLOG_SQL = f"""
SELECT t.system_name, t.table_name,
       CAST(coalesce(count(n.path), 0) AS BIGINT) AS new_files,
       CAST(coalesce(sum(n.size_bytes), 0) AS BIGINT) AS new_bytes,
       min(n.modified_at) AS oldest_modified
FROM ({DISCOVER_TABLES_SQL}) t
LEFT JOIN ({NEW_FILES_SQL}) n USING (system_name, table_name)
GROUP BY t.system_name, t.table_name
"""

LATEST_COMMITTED_RUNS_SQL = """
WITH m AS (
  SELECT split_part(path, '/', 2) AS system_name, split_part(path, '/', 3) AS table_name, run_id FROM processed_files
), last AS (
  SELECT system_name, table_name, max(run_id) AS run_id, CAST(count(*) AS BIGINT) AS files_total
  FROM m GROUP BY system_name, table_name
)
SELECT l.system_name, l.table_name, l.run_id,
       CAST((SELECT count(*) FROM m WHERE m.system_name = l.system_name AND m.table_name = l.table_name
             AND m.run_id = l.run_id) AS BIGINT) AS files_in_run,
       l.files_total
FROM last l
"""
