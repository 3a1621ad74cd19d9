-- Distinct landed file names ending with '-tripdata.csv', with their lower-cased batch name.
select distinct source_file, lower(left(source_file, length(source_file) - 13)) as batch
from trip_rows where ends_with(source_file, '-tripdata.csv')
