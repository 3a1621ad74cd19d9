-- NULL counts of the nineteen required columns of fact, weather, staged trips and marts.
with cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
), fact as (select * from trip_rows where ends_with(source_file, '-tripdata.csv')), staged as (
  select ride_id, case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as rideable_type_code
  from fact where rideable_type in ('classic_bike', 'electric_bike')
), mart_daily as (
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
mart_weekly as (
with staged as (
  select cast(date_trunc('week', started_at) as date) as week_start,
         cast(year(started_at) as int) as yr,
         cast((month(started_at) - 1) // 3 as int) as sn,
         case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as code
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
), counts as (
  select week_start, code, count(*) as rides from staged group by 1, 2
), yr as (
  select week_start, code, yr from (
    select week_start, code, yr, row_number() over (partition by week_start, code order by count(*) desc, yr) as rn
    from staged group by 1, 2, 3) where rn = 1
), sn as (
  select week_start, code, sn from (
    select week_start, code, sn, row_number() over (partition by week_start, code order by count(*) desc, sn) as rn
    from staged group by 1, 2, 3) where rn = 1
), lagged as (
  select c.*, yr.yr, sn.sn,
         lag(rides, 1) over (partition by c.code order by c.week_start) as l1,
         lag(rides, 2) over (partition by c.code order by c.week_start) as l2
  from counts c join yr using (week_start, code) join sn using (week_start, code)
), cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
), scaled as (
  select cast(date_trunc('week', weather_date) as date) as week_start, temperature_2m_mean as t,
         cast(round(temperature_2m_mean * 1000000) as hugeint) as t6,
         cast(round(rain_sum * 1000000) as hugeint) as r6,
         cast(round(snowfall_sum * 1000000) as hugeint) as s6
  from cur
), ww as (
  -- exact half-away-from-zero rounding to one decimal on integers scaled by 1e6
  select week_start, max(t) as max_temp, min(t) as min_temp,
         case when count(t6) > 0 then sign(sum(t6)) * ((abs(sum(t6)) * 2 + count(t6) * 100000) // (count(t6) * 200000)) / 10.0 end as avg_temp,
         case when count(r6) > 0 then sign(sum(r6)) * ((abs(sum(r6)) * 2 + 100000) // 200000) / 10.0 end as total_rain,
         case when count(s6) > 0 then sign(sum(s6)) * ((abs(sum(s6)) * 2 + 100000) // 200000) / 10.0 end as total_snow
  from scaled group by week_start
)
select strftime(l.week_start, '%Y-%m-%d') as year_week, cast(code as int) as rideable_type,
       cast(yr as int) as year, cast(week(l.week_start) as int) as week, cast(sn as int) as season,
       cast(rides as bigint) as rides, cast(l1 as bigint) as rides_lastweek, cast(l2 as bigint) as rides_2weeks_ago,
       cast(ww.max_temp as double) as max_temp, cast(ww.avg_temp as double) as avg_temp,
       cast(ww.min_temp as double) as min_temp, cast(ww.total_rain as double) as total_rain,
       cast(ww.total_snow as double) as total_snow
from lagged l left join ww on ww.week_start = l.week_start
where l1 is not null and l2 is not null
),
mart_monthly as (
with staged as (
  select cast(date_trunc('month', started_at) as date) as month_start,
         case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as code
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
), counts as (
  select month_start, code, count(*) as rides from staged group by 1, 2
), lagged as (
  select *, lag(rides, 1) over (partition by code order by month_start) as l1,
            lag(rides, 2) over (partition by code order by month_start) as l2
  from counts
)
select strftime(month_start, '%Y-%m') as year_month, cast(code as int) as rideable_type,
       cast(year(month_start) as int) as year, cast(month(month_start) as int) as month,
       cast((month(month_start) - 1) // 3 as int) as season,
       cast(rides as bigint) as rides, cast(l1 as bigint) as rides_lastmonth, cast(l2 as bigint) as rides_2months_ago
from lagged
where l1 is not null and l2 is not null
),
checks as (
select 'fact' as table_name, 'ride_id' as column_name, 'not_null' as rule, cast(count(*) filter (where ride_id is null) as bigint) as failures from fact
union all
select 'fact' as table_name, 'rideable_type' as column_name, 'not_null' as rule, cast(count(*) filter (where rideable_type is null) as bigint) as failures from fact
union all
select 'fact' as table_name, 'started_at' as column_name, 'not_null' as rule, cast(count(*) filter (where started_at is null) as bigint) as failures from fact
union all
select 'weather' as table_name, 'weather_date' as column_name, 'not_null' as rule, cast(count(*) filter (where weather_date is null) as bigint) as failures from cur
union all
select 'weather' as table_name, 'temperature_2m_mean' as column_name, 'not_null' as rule, cast(count(*) filter (where temperature_2m_mean is null) as bigint) as failures from cur
union all
select 'weather' as table_name, 'precipitation_sum' as column_name, 'not_null' as rule, cast(count(*) filter (where precipitation_sum is null) as bigint) as failures from cur
union all
select 'weather' as table_name, 'rain_sum' as column_name, 'not_null' as rule, cast(count(*) filter (where rain_sum is null) as bigint) as failures from cur
union all
select 'weather' as table_name, 'snowfall_sum' as column_name, 'not_null' as rule, cast(count(*) filter (where snowfall_sum is null) as bigint) as failures from cur
union all
select 'weather' as table_name, 'weather_code' as column_name, 'not_null' as rule, cast(count(*) filter (where weather_code is null) as bigint) as failures from cur
union all
select 'staged' as table_name, 'ride_id' as column_name, 'not_null' as rule, cast(count(*) filter (where ride_id is null) as bigint) as failures from staged
union all
select 'staged' as table_name, 'rideable_type_code' as column_name, 'not_null' as rule, cast(count(*) filter (where rideable_type_code is null) as bigint) as failures from staged
union all
select 'mart_weekly' as table_name, 'rides' as column_name, 'not_null' as rule, cast(count(*) filter (where rides is null) as bigint) as failures from mart_weekly
union all
select 'mart_weekly' as table_name, 'rides_lastweek' as column_name, 'not_null' as rule, cast(count(*) filter (where rides_lastweek is null) as bigint) as failures from mart_weekly
union all
select 'mart_weekly' as table_name, 'rides_2weeks_ago' as column_name, 'not_null' as rule, cast(count(*) filter (where rides_2weeks_ago is null) as bigint) as failures from mart_weekly
union all
select 'mart_monthly' as table_name, 'rides' as column_name, 'not_null' as rule, cast(count(*) filter (where rides is null) as bigint) as failures from mart_monthly
union all
select 'mart_monthly' as table_name, 'rides_lastmonth' as column_name, 'not_null' as rule, cast(count(*) filter (where rides_lastmonth is null) as bigint) as failures from mart_monthly
union all
select 'mart_monthly' as table_name, 'rides_2months_ago' as column_name, 'not_null' as rule, cast(count(*) filter (where rides_2months_ago is null) as bigint) as failures from mart_monthly
union all
select 'mart_daily' as table_name, 'rides' as column_name, 'not_null' as rule, cast(count(*) filter (where rides is null) as bigint) as failures from mart_daily
union all
select 'mart_daily' as table_name, 'rides_lastday' as column_name, 'not_null' as rule, cast(count(*) filter (where rides_lastday is null) as bigint) as failures from mart_daily
)
select *, failures = 0 as passed from checks
