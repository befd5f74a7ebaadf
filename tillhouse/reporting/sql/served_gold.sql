-- The Gold rows whose keys fit the serving tables.
SELECT *
FROM stacked_gold
WHERE coalesce(length(group_key), 0) <= CASE table_name WHEN 'country_summary' THEN 10 ELSE 100 END
