SELECT site_id, day, sum(value) AS litres, coalesce(sum(value) FILTER (status = 'on_time'), 0) AS on_time_litres,
       count(*) FILTER (status = 'late_accepted') AS revisions
FROM classified WHERE topic = 'water' AND status <> 'rejected' AND progress >= day + 1
GROUP BY ALL
