-- New archives of the newest listing with a CSV member: batch and the rows appended to the fact.
with newest as (
  select body from bucket_listings order by fetched_at desc, listing_id desc limit 1
), names as (
  select distinct unnest(regexp_extract_all(body, '[\p{L}\p{N}_-]+\.zip')) as archive_name from newest
), new as (
  select archive_name from names where archive_name not in (select archive_name from processed_files)
), e as (select distinct * from archive_entries where archive_name in (select archive_name from new)),
members as (
  select archive_name from e group by 1
  having bool_and(archive_readable) and count(*) filter (where lower(entry_name) like '%.csv') > 0
), loaded as (
  select m.archive_name, replace(m.archive_name, '.zip', '.csv') as csv_name from members m
)
select l.archive_name,
       case when ends_with(csv_name, '-tripdata.csv') then lower(left(csv_name, length(csv_name) - 13)) end as batch,
       cast(case when ends_with(csv_name, '-tripdata.csv')
                 then (select count(*) from trip_rows t where t.source_file = l.csv_name) else 0 end as bigint) as rows_loaded
from loaded l
