-- Current daily weather (newest fetch per date) with calendar columns.
with cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
)
select weather_date as date,
       cast(year(weather_date) as int) as year,
       cast(month(weather_date) as int) as month,
       cast(week(weather_date) as int) as week,
       strftime(weather_date, '%Y-%m') as year_month,
       strftime(cast(date_trunc('week', weather_date) as date), '%Y-%m-%d') as year_week,
       temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, weather_code
from cur
