-- The ten payer countries with the most completed revenue.
SELECT (row_number() OVER (ORDER BY total_revenue DESC, country_code NULLS FIRST))::INTEGER AS position, *
FROM country_summary
QUALIFY position <= 10
