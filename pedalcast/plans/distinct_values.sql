-- Levels of the daily additive model's factor features in training rows.
with mart_daily as (
with staged as (
  select cast(started_at as date) as day,
         case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as code
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
), counts as (
  select day, code, count(*) as rides from staged group by 1, 2
), lagged as (
  select *, lag(rides, 1) over (partition by code order by day) as l1 from counts
), cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
)
select l.day as year_day, cast(code as int) as rideable_type,
       cast(year(l.day) as int) as year, cast(month(l.day) as int) as month,
       cast((month(l.day) - 1) // 3 as int) as season,
       cast(dayofyear(l.day) as int) as day_of_year, cast(isodow(l.day) as int) as day_of_week,
       cast(case when isodow(l.day) in (6, 7) then 1 else 0 end as int) as is_weekend,
       cast(rides as bigint) as rides, cast(l1 as bigint) as rides_lastday,
       w.temperature_2m_mean as temp, w.rain_sum as total_rain, w.snowfall_sum as total_snow,
       cast(case when w.snowfall_sum > 0 then 1 else 0 end as int) as is_snow
from lagged l left join cur w on w.weather_date = l.day
where l1 is not null and l.day >= date '2021-01-01'
),
clean as (select * from mart_daily where year_day is not null and rideable_type is not null and year is not null and month is not null and season is not null and day_of_year is not null and day_of_week is not null and is_weekend is not null and rides is not null and rides_lastday is not null and coalesce(isfinite(temp), false) and coalesce(isfinite(total_rain), false) and coalesce(isfinite(total_snow), false) and is_snow is not null),
ranked as (select period, row_number() over (order by period desc) as r from (select distinct year_day as period from clean)),
train as (select c.* from clean c join ranked k on k.period = c.year_day where k.r > 455)
select distinct 'rideable_type' as feature, cast(rideable_type as int) as value from train
union
select distinct 'season' as feature, cast(season as int) as value from train
union
select distinct 'day_of_week' as feature, cast(day_of_week as int) as value from train
union
select distinct 'is_snow' as feature, cast(is_snow as int) as value from train
