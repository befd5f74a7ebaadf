-- The order documents with their times parsed. All instants are UTC timestamps without a zone.
SELECT * EXCLUDE (times) REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at),
    times[1] AS created_at,
    times[2] AS updated_at
FROM (
    SELECT *, [
        CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?')
                THEN TRY_CAST(text AS TIMESTAMP)
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(TRY_CAST(text AS TIMESTAMPTZ)))
        END
        FOR text IN [trim(create_time, ' '), trim(update_time, ' ')]
    ] AS times
    FROM bronze_orders
)
