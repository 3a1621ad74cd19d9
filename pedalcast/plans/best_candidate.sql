-- Per model, the finished run with the lowest RMSE; ties to the earliest start, then run_id.
select model_name, run_id, rmse from model_runs
where status = 'FINISHED' and rmse is not null
qualify row_number() over (partition by model_name order by rmse, started_at, run_id) = 1
