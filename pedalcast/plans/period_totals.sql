-- Total rides per month across both modelled types.
select 'month' as grain, cast(date_trunc('month', started_at) as date) as period, cast(count(*) as bigint) as rides
from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
group by 2
