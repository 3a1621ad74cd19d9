-- Weekly weather per Monday from the newest fetch per date, unrounded.
with cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
)
select cast(date_trunc('week', weather_date) as date) as week_start,
       max(temperature_2m_mean) as max_temp, avg(temperature_2m_mean) as avg_temp, min(temperature_2m_mean) as min_temp,
       sum(rain_sum) as total_rain, sum(snowfall_sum) as total_snow
from cur group by 1
