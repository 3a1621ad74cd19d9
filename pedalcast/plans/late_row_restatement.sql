-- Monthly mart rows changed by loading the batch with the largest name (late rows included).
with fact as (
  select lower(left(source_file, length(source_file) - 13)) as batch, *
  from trip_rows where ends_with(source_file, '-tripdata.csv')
), tb as (select max(batch) as b from fact),
before as (
  with src as (select * from fact where batch <> (select b from tb)), monthly as (
  select cast(date_trunc('month', started_at) as date) as m, case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as code, count(*) as rides
  from src where rideable_type in ('classic_bike', 'electric_bike') group by 1, 2
), mart as (
  select strftime(m, '%Y-%m') as year_month, code as rideable_type, rides,
         lag(rides, 1) over (partition by code order by m) as l1,
         lag(rides, 2) over (partition by code order by m) as l2
  from monthly qualify l1 is not null and l2 is not null
) select * from mart
),
after as (
  with src as (select * from fact), monthly as (
  select cast(date_trunc('month', started_at) as date) as m, case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as code, count(*) as rides
  from src where rideable_type in ('classic_bike', 'electric_bike') group by 1, 2
), mart as (
  select strftime(m, '%Y-%m') as year_month, code as rideable_type, rides,
         lag(rides, 1) over (partition by code order by m) as l1,
         lag(rides, 2) over (partition by code order by m) as l2
  from monthly qualify l1 is not null and l2 is not null
) select * from mart
)
select coalesce(a.year_month, b.year_month) as year_month, cast(coalesce(a.rideable_type, b.rideable_type) as int) as rideable_type,
       cast(b.rides as bigint) as rides_before, cast(a.rides as bigint) as rides_after,
       cast(b.l1 as bigint) as lastmonth_before, cast(a.l1 as bigint) as lastmonth_after
from before b full outer join after a on a.year_month = b.year_month and a.rideable_type = b.rideable_type
where b.rides is distinct from a.rides or b.l1 is distinct from a.l1 or b.l2 is distinct from a.l2
