-- Daily rides per start station and type with the previous ride day's rides.
with counts as (
  select start_station_id, cast(started_at as date) as day, case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as rideable_type, count(*) as rides
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike') and start_station_id is not null
  group by 1, 2, 3
)
select start_station_id, day, cast(rideable_type as int) as rideable_type, cast(rides as bigint) as rides,
       cast(lag(rides) over (partition by start_station_id, rideable_type order by day) as bigint) as rides_lastday
from counts
