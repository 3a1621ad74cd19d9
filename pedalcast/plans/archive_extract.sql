-- Per archive: first CSV member (any case), target CSV name, its size and a status.
with e as (select distinct * from archive_entries),
firstcsv as (
  select archive_name, entry_name as member, entry_bytes as member_bytes from e
  where lower(entry_name) like '%.csv'
  qualify row_number() over (partition by archive_name order by entry_index) = 1
),
arch as (select archive_name, bool_and(archive_readable) as readable from e group by 1)
select a.archive_name, f.member, replace(a.archive_name, '.zip', '.csv') as csv_name, f.member_bytes,
       case when not a.readable then 'corrupt' when f.member is null then 'no_csv' else 'extracted' end as status
from arch a left join firstcsv f using (archive_name)
