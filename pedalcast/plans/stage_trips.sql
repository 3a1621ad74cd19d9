-- Staged trips: modelled vehicle types of the monthly trip files, with calendar columns.
select ride_id, rideable_type, started_at,
       cast(year(started_at) as int) as year,
       cast(month(started_at) as int) as month,
       cast(week(started_at) as int) as week,
       strftime(started_at, '%Y-%m') as year_month,
       strftime(cast(date_trunc('week', started_at) as date), '%Y-%m-%d') as year_week,
       cast(started_at as date) as date,
       cast(dayofyear(started_at) as int) as day_of_year,
       cast(isodow(started_at) as int) as day_of_week,
       cast((month(started_at) - 1) // 3 as int) as season,
       cast(case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as int) as rideable_type_code
from trip_rows
where ends_with(source_file, '-tripdata.csv')
  and rideable_type in ('classic_bike', 'electric_bike')
