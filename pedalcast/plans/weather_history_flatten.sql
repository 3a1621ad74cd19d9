-- One row per day of each valid archived payload, inside the payload's requested range.
with valid as (
  select * from (select distinct * from weather_payloads) p
  where json_valid(body) and json_type(body) = 'OBJECT' and json_type(body, '$.daily') = 'OBJECT'
    and json_type(body, '$.daily.time') = 'ARRAY' and json_type(body, '$.daily.temperature_2m_mean') = 'ARRAY'
    and json_type(body, '$.daily.precipitation_sum') = 'ARRAY' and json_type(body, '$.daily.rain_sum') = 'ARRAY'
    and json_type(body, '$.daily.snowfall_sum') = 'ARRAY' and json_type(body, '$.daily.weather_code') = 'ARRAY'
    and json_array_length(body, '$.daily.time') = json_array_length(body, '$.daily.temperature_2m_mean')
    and json_array_length(body, '$.daily.time') = json_array_length(body, '$.daily.precipitation_sum')
    and json_array_length(body, '$.daily.time') = json_array_length(body, '$.daily.rain_sum')
    and json_array_length(body, '$.daily.time') = json_array_length(body, '$.daily.snowfall_sum')
    and json_array_length(body, '$.daily.time') = json_array_length(body, '$.daily.weather_code')
), days as (
  select payload_id, kind, requested_at, start_date, end_date, i,
         cast(json_extract_string(body, '$.daily.time[' || i || ']') as date) as weather_date,
         cast(json_extract_string(body, '$.daily.temperature_2m_mean[' || i || ']') as double) as temperature_2m_mean,
         cast(json_extract_string(body, '$.daily.precipitation_sum[' || i || ']') as double) as precipitation_sum,
         cast(json_extract_string(body, '$.daily.rain_sum[' || i || ']') as double) as rain_sum,
         cast(json_extract_string(body, '$.daily.snowfall_sum[' || i || ']') as double) as snowfall_sum,
         cast(json_extract_string(body, '$.daily.weather_code[' || i || ']') as int) as weather_code
  from valid, generate_series(0, cast(json_array_length(body, '$.daily.time') as bigint) - 1) g(i)
)
select payload_id, weather_date, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, weather_code
from days where kind = 'archive' and weather_date between start_date and end_date
