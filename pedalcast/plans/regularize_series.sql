-- Per-type monthly totals on every month between the type's first and last month; gaps NULL.
with totals as (
  select case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as rideable_type, cast(date_trunc('month', started_at) as date) as period, count(*) as y
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
  group by 1, 2
), bounds as (
  select rideable_type, min(period) as lo, max(period) as hi from totals group by 1
), spine as (
  select rideable_type, cast(unnest(generate_series(lo, hi, interval 1 month)) as date) as period from bounds
)
select cast(s.rideable_type as int) as rideable_type, s.period, cast(t.y as bigint) as y
from spine s left join totals t using (rideable_type, period)
