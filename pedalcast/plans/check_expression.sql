-- Negative precipitation, rain and snowfall in current weather (NULL never fails).
with cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
), checks as (
select 'weather' as table_name, 'precipitation_sum' as column_name, '>= 0' as rule, cast(count(*) filter (where precipitation_sum is not null and precipitation_sum < 0) as bigint) as failures from cur
union all
select 'weather' as table_name, 'rain_sum' as column_name, '>= 0' as rule, cast(count(*) filter (where rain_sum is not null and rain_sum < 0) as bigint) as failures from cur
union all
select 'weather' as table_name, 'snowfall_sum' as column_name, '>= 0' as rule, cast(count(*) filter (where snowfall_sum is not null and snowfall_sum < 0) as bigint) as failures from cur
)
select *, failures = 0 as passed from checks
