-- Per candidate run newer than its model's latest registration: gate, review decision and promotion.
with r as (select * from review_replies qualify row_number() over (partition by reply_id order by replied_at) = 1),
p as (
  select *, case when valid then body end as jbody from (
    select *, coalesce(body is not null and json_valid(body) and json_type(case when json_valid(body) then body end) = 'OBJECT', false) as valid from r
  )
),
t as (
  select *,
    case when valid and list_contains(json_keys(jbody), 'decision') then
      upper(case json_type(jbody, '$.decision') when 'NULL' then 'None'
                 when 'BOOLEAN' then case when json_extract(jbody, '$.decision')::varchar = 'true' then 'True' else 'False' end
                 else json_extract_string(jbody, '$.decision') end)
      else 'STOP' end as dec,
    case when valid and list_contains(json_keys(jbody), 'reason') then
      case json_type(jbody, '$.reason') when 'NULL' then 'None'
           when 'BOOLEAN' then case when json_extract(jbody, '$.reason')::varchar = 'true' then 'True' else 'False' end
           else json_extract_string(jbody, '$.reason') end
      else 'No reason provided' end as reason_text
  from p
),
verdicts as (
  select reply_id, run_id, replied_at,
         case when not valid then 'STOP' when dec in ('ALLOW', 'STOP') then dec else 'STOP' end as decision,
         case when not valid then 'Invalid AI gate response'
              when dec in ('ALLOW', 'STOP') then substr(reason_text, 1, 500)
              else 'Invalid decision value from AI gate' end as reason
  from t
),
v as (select distinct * from model_versions),
latest as (
  select model_name, max(registered_at) as last_reg, arg_max(run_id, version) as run_id, max(version) as version
  from v group by 1
),
base as (select l.*, (select max(rmse) from model_runs m where m.run_id = l.run_id) as baseline_rmse from latest l),
c as (
  select m.run_id, m.model_name, m.started_at, m.rmse, b.baseline_rmse, coalesce(b.version, 0) as latest_version
  from model_runs m left join base b using (model_name)
  where m.status = 'FINISHED' and m.rmse is not null and (b.last_reg is null or m.started_at > b.last_reg)
),
rev as (
  select run_id, decision from verdicts
  qualify row_number() over (partition by run_id order by replied_at desc, reply_id desc) = 1
),
report as (
  select c.*, (c.baseline_rmse is null or c.rmse <= c.baseline_rmse * 1.05) as gate_passed,
         coalesce(rev.decision, 'STOP') as decision
  from c left join rev using (run_id)
)
select run_id, model_name, rmse, baseline_rmse, gate_passed, decision, gate_passed and decision = 'ALLOW' as promoted
from report
