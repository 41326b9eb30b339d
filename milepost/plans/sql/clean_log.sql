-- Log rows without padding, with invalid dates as null.
SELECT log_id,
       rtrim(stdnt_id, ' ') AS stdnt_id,
       rtrim(ref_num, ' ') AS ref_num,
       rtrim(log_action, ' ') AS action,
       CASE WHEN log_date BETWEEN 17530101 AND 99991231
            THEN try_strptime(log_date::VARCHAR, '%Y%m%d')::DATE END AS log_day,
       make_timestamp(epoch_us(logged_at)) AS logged_at
FROM class_log
