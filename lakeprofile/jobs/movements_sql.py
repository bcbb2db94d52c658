"""Reference SQL for the movement jobs whose answer needs no text parsing, over a view ``erp_movements``."""

# Only a null insertion time is invalid for a native timestamp column.
INVALID_TIMES_MOVEMENTS_SQL = """
SELECT 'null' AS raw_value, CAST(count(*) AS BIGINT) AS cnt
FROM erp_movements WHERE record_insertion_time IS NULL
HAVING count(*) > 0
"""
