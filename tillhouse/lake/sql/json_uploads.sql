-- The uploads to .json paths: whether each is still held, its shape, and its records.
SELECT *,
    CASE shape WHEN 'array' THEN json_extract(content, '$[*]') WHEN 'object' THEN [content::JSON] END AS records
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(uploaded_at)) AS uploaded_at),
        row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_no DESC) = 1 AS is_held,
        CASE
            WHEN content = '' THEN 'empty'
            WHEN NOT json_valid(content) THEN 'invalid'
            WHEN json_type(content) IN ('ARRAY', 'OBJECT') THEN lower(json_type(content))
            ELSE 'scalar'
        END AS shape
    FROM bronze_files
    WHERE ends_with(path, '.json')
)
