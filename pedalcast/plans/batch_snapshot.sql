-- Fact rows of the batches of the latest month (first six characters of the batch name).
with fact as (
  select lower(left(source_file, length(source_file) - 13)) as batch, *
  from trip_rows where ends_with(source_file, '-tripdata.csv')
)
select ride_id, rideable_type, started_at from fact
where left(batch, 6) = (select max(left(batch, 6)) from fact)
