-- Per station, day and type: departures, arrivals and the largest excess of departures since midnight.
with rides as (
  select *, case rideable_type when 'classic_bike' then 1 else 2 end as code
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
), moves as (
  select start_station_id as station_id, started_at as moment, code, 1 as leaving from rides
  union all
  select end_station_id, ended_at, code, -1 from rides
), running as (
  select *, cast(moment as date) as day,
         sum(leaving) over (partition by station_id, cast(moment as date), code order by moment) as excess
  from moves where station_id is not null and moment is not null
)
select station_id, day, cast(code as int) as rideable_type,
       count(*) filter (where leaving = 1) as departures, count(*) filter (where leaving = -1) as arrivals,
       cast(greatest(max(excess), 0) as bigint) as bikes_needed
from running group by all
