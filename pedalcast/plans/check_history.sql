-- Per grain and type: periods with rides, the last one, and whether holdout plus offset fit (as of today).
with staged as (
  select cast(started_at as date) as d, case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as code
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
), per as (
  select distinct 'day' as grain, code, d as period, 455 as need from staged
  union all
  select distinct 'week', code, cast(date_trunc('week', d) as date), 52 from staged
  union all
  select distinct 'month', code, cast(date_trunc('month', d) as date), 12 from staged
)
select grain, cast(code as int) as rideable_type, cast(count(*) as bigint) as n_periods, max(period) as last_period,
       case when count(*) > max(need) and max(period) <= current_date then 'ok'
            when count(*) <= max(need) then 'too_short' else 'future' end as status
from per group by grain, code
