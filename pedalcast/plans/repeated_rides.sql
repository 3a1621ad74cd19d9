WITH fact AS (
    SELECT lower(replace(source_file, '-tripdata.csv', '')) AS batch, ride_id
    FROM trip_rows
    WHERE source_file LIKE '%-tripdata.csv'
), firsts AS (
    SELECT ride_id, min(batch) AS first_batch FROM fact GROUP BY ride_id
)
SELECT
    batch,
    count(*) AS n_rows,
    count(DISTINCT ride_id) AS n_rides,
    count(*) - count(DISTINCT ride_id) AS repeated_rows,
    count(DISTINCT CASE WHEN first_batch < batch THEN ride_id END) AS resent_rides
FROM fact JOIN firsts USING (ride_id)
GROUP BY batch
