SELECT a.site_id, date_trunc('week', a.day)::DATE AS week_start, count(*) AS pairs,
       if(abs(avg(b.value - a.value)) < 1e-9, 0, avg(b.value - a.value)) AS offset_c,
       max(abs(b.value - a.value)) AS max_gap_c,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM temperatures a JOIN temperatures b USING (site_id, ts)
WHERE a.sensor = 'TH1' AND b.sensor = 'TH2'
GROUP BY ALL HAVING count(*) >= 12
