-- Weather table after applying the loads in fetch order: newest row per date, NULLs kept.
with cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
)
select weather_date, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, weather_code from cur
