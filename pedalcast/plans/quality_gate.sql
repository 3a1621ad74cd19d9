-- Each finished run against the highest version of its model registered before the run started.
with c as (select * from model_runs where status = 'FINISHED' and rmse is not null),
base as (
  select c.run_id, v.run_id as base_run from c join (select distinct * from model_versions) v
    on v.model_name = c.model_name and v.registered_at < c.started_at
  qualify row_number() over (partition by c.run_id order by v.version desc) = 1
)
select c.run_id, c.model_name, c.rmse, r.rmse as baseline_rmse,
       case when r.rmse is null then true else c.rmse <= r.rmse * 1.05 end as passed
from c left join base b using (run_id) left join model_runs r on r.run_id = b.base_run
