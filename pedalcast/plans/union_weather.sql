-- Observed days after the last trip week up to the day before as_of, plus 14 forecast days.
with cur as (
  select * from weather_days
  qualify row_number() over (partition by weather_date order by fetched_at desc) = 1
), valid as (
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
), asof_day as (
  select max(cast(requested_at as date)) as as_of from weather_payloads where kind = 'forecast'
), chosen as (
  select v.payload_id, a.as_of from valid v, asof_day a
  where v.kind = 'forecast' and cast(v.requested_at as date) <= a.as_of
  order by v.requested_at desc, v.payload_id desc limit 1
), fc as (
  select d.weather_date, d.temperature_2m_mean, d.precipitation_sum, d.rain_sum, d.snowfall_sum, d.weather_code
  from days d join chosen c using (payload_id)
  where d.weather_date >= c.as_of and d.weather_date < c.as_of + 14
), bounds as (
  select cast(date_trunc('week', max(started_at)) as date) as last_monday, min(cast(started_at as date)) as first_day
  from trip_rows
  where ends_with(source_file, '-tripdata.csv') and rideable_type in ('classic_bike', 'electric_bike')
), ahead as (
  select c.weather_date, 'observed' as source, c.temperature_2m_mean, c.precipitation_sum, c.rain_sum, c.snowfall_sum, c.weather_code
  from cur c, bounds b, asof_day a
  where c.weather_date > b.last_monday and c.weather_date < a.as_of
  union all
  select weather_date, 'forecast' as source, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, weather_code from fc
)
select * from ahead
