-- Each run with family, grain, counts, parameter map (last value per key) and metric map.
with e as (
  select run_id, unnest(params) as kv, generate_subscripts(params, 1) as i from model_runs
), last_kv as (
  select run_id, kv.key as k, kv.value as val from e where kv.key is not null
  qualify row_number() over (partition by run_id, kv.key order by i desc) = 1
), pm as (
  select run_id, map_from_entries(list({'key': k, 'value': val})) as params from last_kv group by 1
)
select m.run_id, m.model_name, split_part(m.model_name, '_', 1) as family,
       case when strpos(m.model_name, '_') > 0 then substr(m.model_name, strpos(m.model_name, '_') + 1) end as grain,
       m.status, m.n_tested, m.n_succeeded, coalesce(pm.params, map()) as params,
       map_from_entries(list_filter([
         {'key': 'rmse', 'value': m.rmse}, {'key': 'mae', 'value': m.mae},
         {'key': 'wmape', 'value': m.wmape}, {'key': 'r2', 'value': m.r2}], lambda x: x.value is not null)
         || [{'key': 'label_mean', 'value': m.label_mean}, {'key': 'n_valid', 'value': cast(m.n_valid as double)}]) as metrics
from model_runs m left join pm using (run_id)
