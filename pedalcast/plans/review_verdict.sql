-- Reviewer replies parsed as strict JSON into ALLOW or STOP with a reason of at most 500 characters.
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
)
select reply_id, run_id, decision, reason from verdicts
