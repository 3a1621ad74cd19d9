-- Staged type codes outside 1 and 2 (NULL codes never fail).
with fact as (select * from trip_rows where ends_with(source_file, '-tripdata.csv')), checks as (
select 'staged' as table_name, 'rideable_type_code' as column_name, 'accepted_values' as rule,
       cast(count(*) filter (where code is not null and code not in (1, 2)) as bigint) as failures
from (select case rideable_type when 'classic_bike' then 1 when 'electric_bike' then 2 end as code from fact)
)
select *, failures = 0 as passed from checks
