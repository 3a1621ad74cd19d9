-- Regular monthly total series labelled from the end: 12 holdout points, older points train.
with totals as (
  select cast(date_trunc('month', started_at) as date) as period, count(*) as y
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
  group by 1
), spine as (
  select cast(unnest(generate_series(min(period), max(period), interval 1 month)) as date) as period from totals
), pts as (
  select s.period, cast(t.y as bigint) as y, row_number() over (order by s.period desc) as pos
  from spine s left join totals t using (period)
)
select period, y, case when pos <= 12 then 'holdout' else 'train' end as split from pts
