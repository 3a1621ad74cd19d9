-- Distinct names in the newest listing that the ledger has not committed.
with newest as (
  select body from bucket_listings order by fetched_at desc, listing_id desc limit 1
), names as (
  select distinct unnest(regexp_extract_all(body, '[\p{L}\p{N}_-]+\.zip')) as archive_name from newest
)
select archive_name from names where archive_name not in (select archive_name from processed_files)
