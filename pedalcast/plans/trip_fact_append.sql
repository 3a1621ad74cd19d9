-- Every fact row with its batch, repeats kept, values unchanged.
with fact as (
  select lower(left(source_file, length(source_file) - 13)) as batch, *
  from trip_rows where ends_with(source_file, '-tripdata.csv')
)
select batch, ride_id, rideable_type, started_at from fact
