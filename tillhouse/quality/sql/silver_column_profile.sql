-- Missing, distinct and longest values of each Silver column.
SELECT
    column_name,
    count(*) AS row_count,
    count(*) - count(cell.value) AS null_count,
    count(DISTINCT cell.value) AS distinct_count,
    CASE WHEN bool_or(cell.is_text) THEN count(*) FILTER (cell.value = '') END AS empty_count,
    CASE WHEN bool_or(cell.is_text) THEN max(length(cell.value))::INTEGER END AS max_length
FROM (
    SELECT {'value': COLUMNS(*)::VARCHAR, 'is_text': typeof(COLUMNS(*)) = 'VARCHAR'} FROM silver
) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
