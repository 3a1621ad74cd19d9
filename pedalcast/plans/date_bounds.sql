-- First and last calendar day of the trip fact, any vehicle type.
select min(cast(started_at as date)) as first_day, max(cast(started_at as date)) as last_day
from trip_rows where ends_with(source_file, '-tripdata.csv')
