"""Reference SQL for the checks and repairs of stored state, over views ``prior_value_counts`` and ``prior_period_counts``."""

CHECK_PRIOR_STATE_CONSISTENCY_SQL = """
WITH v AS (
  SELECT system_name, table_name, col_name,
         CAST(sum(cnt) AS BIGINT) AS value_cells,
         CAST(coalesce(sum(CASE WHEN vtype IN ('null', 'empty') THEN cnt END), 0) AS BIGINT) AS value_missing,
         CAST(count(*) FILTER (WHERE first_seen > last_seen) AS BIGINT) AS bad_ranges
  FROM prior_value_counts GROUP BY ALL
), p AS (
  SELECT system_name, table_name, col_name,
         CAST(sum(total_cnt) AS BIGINT) AS period_cells, CAST(sum(null_cnt) AS BIGINT) AS period_missing
  FROM prior_period_counts GROUP BY ALL
), j AS (
  SELECT coalesce(v.system_name, p.system_name) AS system_name,
         coalesce(v.table_name, p.table_name) AS table_name,
         coalesce(v.col_name, p.col_name) AS col_name,
         coalesce(value_cells, 0) AS value_cells, coalesce(period_cells, 0) AS period_cells,
         coalesce(value_missing, 0) AS value_missing, coalesce(period_missing, 0) AS period_missing,
         coalesce(bad_ranges, 0) AS bad_ranges
  FROM v FULL JOIN p ON v.system_name = p.system_name AND v.table_name = p.table_name AND v.col_name = p.col_name
)
SELECT *, (value_cells = period_cells AND value_missing = period_missing AND bad_ranges = 0) AS ok FROM j
"""

NORMALIZE_IMPORTED_VALUE_COUNTS_SQL = """
WITH fixed AS (
  SELECT system_name, table_name, col_name,
         CASE WHEN vtype = 'long' THEN 'int' ELSE vtype END AS vtype,
         CASE WHEN length(value) >= 2 AND starts_with(value, '"') AND ends_with(value, '"')
              THEN replace(value[2:length(value) - 1], '""', '"') ELSE value END AS value,
         cnt, first_seen, last_seen
  FROM prior_value_counts
)
SELECT system_name, table_name, col_name, vtype, value,
       CAST(sum(cnt) AS BIGINT) AS cnt, min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM fixed GROUP BY ALL
"""
