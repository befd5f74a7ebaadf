-- The entries of the listings that are data files of their layer.
SELECT * REPLACE (make_timestamp(epoch_us(modified_at)) AS modified_at)
FROM lake_listings
WHERE NOT is_directory AND (
    layer = 'bronze' AND ends_with(path, '.json') OR layer IN ('silver', 'gold') AND ends_with(path, '.parquet')
)
