-- Archive names in each listing body, numbered in body order.
with m as (
  select listing_id, regexp_extract_all(body, '[\p{L}\p{N}_-]+\.zip') as names from bucket_listings
)
select listing_id, cast(unnest(range(1, len(names) + 1)) as int) as position, unnest(names) as archive_name
from m
