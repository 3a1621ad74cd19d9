-- Per model, the highest version with its run, description and the run's RMSE.
with v as (
  select * from (select distinct * from model_versions)
  qualify row_number() over (partition by model_name order by version desc) = 1
)
select v.model_name, v.version, v.run_id, v.description,
       (select max(r.rmse) from model_runs r where r.run_id = v.run_id) as baseline_rmse
from v
