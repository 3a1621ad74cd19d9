-- Mean weekly weather per ISO week number of the Monday; empty weekly sums count 0.
with cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
), weekly as (
  select cast(date_trunc('week', weather_date) as date) as week_start,
         max(temperature_2m_mean) as max_temp, avg(temperature_2m_mean) as avg_temp, min(temperature_2m_mean) as min_temp,
         coalesce(sum(rain_sum), 0) as total_rain, coalesce(sum(snowfall_sum), 0) as total_snow
  from cur group by 1
), clim as (
  select cast(week(week_start) as int) as iso_week, avg(max_temp) as max_temp, avg(avg_temp) as avg_temp,
         avg(min_temp) as min_temp, avg(total_rain) as total_rain, avg(total_snow) as total_snow
  from weekly group by 1
)
select * from clim
