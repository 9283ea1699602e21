select process_name, date_trunc('month', start_time)::date as run_month,
    count(*) as execution_count,
    count(*) filter (status = 'COMPLETED') as completed_count,
    count(*) filter (status = 'FAILED') as failed_count,
    count(*) filter (status = 'RUNNING') as unfinished_count,
    median(seconds)::double as median_seconds,
    max(seconds) as max_seconds,
    count(*) filter (met_another) as overlapping_count
from (
    select *,
        if(status = 'COMPLETED', (epoch_us(end_time) - epoch_us(start_time)) // 1000000, null) as seconds,
        exists (from control_log_history other
            where other.id != entry.id and other.start_time <= entry.start_time and entry.start_time < other.end_time
        ) as met_another
    from control_log_history entry
)
group by all
