-- Per start station: errors of the count 12 months earlier over the last 12 months (months without rides count 0).
with staged as (
  select start_station_id, cast(date_trunc('month', started_at) as date) as m from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
), bounds as (select max(m) as hi from staged),
counts as (select start_station_id, m, count(*) as y from staged where start_station_id is not null group by 1, 2),
stations as (select distinct start_station_id from counts),
months as (select cast(unnest(generate_series(hi - interval 11 month, hi, interval 1 month)) as date) as m from bounds),
grid as (select s.start_station_id, mo.m from stations s, months mo),
pairs as (
  select g.start_station_id, coalesce(c.y, 0) as y, coalesce(p.y, 0) as y_hat
  from grid g
  left join counts c on c.start_station_id = g.start_station_id and c.m = g.m
  left join counts p on p.start_station_id = g.start_station_id and p.m = cast(g.m - interval 12 month as date)
)
select start_station_id, cast(count(*) as bigint) as n, sqrt(avg((y - y_hat) ^ 2)) as rmse, avg(abs(y - y_hat)) as mae,
       case when sum(abs(y)) = 0 then null else sum(abs(y - y_hat)) / sum(abs(y)) end as wmape
from pairs group by 1
