-- The locations with at least 0.2% of a day's commit deliveries.
SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, location,
    count(*) AS delivery_count, (sum(count(*)) OVER (PARTITION BY event_date))::BIGINT AS day_total
FROM storage_events
JOIN commit_files USING (bucket_uri, object_key)
WHERE event_type = 'created'
GROUP BY event_date, location
QUALIFY delivery_count * 500 >= day_total
