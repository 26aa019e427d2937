SELECT *
FROM (
    SELECT site_id, ts,
           max(value) FILTER (path = 'root.raw.electrical.Etot.value') AS etot,
           max(value) FILTER (path = 'root.raw.electrical.MiAC1.value') AS miac1,
           max(value) FILTER (path = 'root.raw.electrical.MiAC2.value') AS miac2,
           max(value) FILTER (path = 'root.raw.electrical.HVAC1.value') AS hvac1,
           max(value) FILTER (path = 'root.raw.electrical.HVAC2.value') AS hvac2,
           max(value) FILTER (path = 'root.raw.thermo.TH1.value') AS th1,
           max(value) FILTER (path = 'root.raw.thermo.TH2.value') AS th2,
           max(value) FILTER (path = 'root.raw.motion.Mov1.value') AS mov1,
           max(value) FILTER (path = 'root.raw.water.W1.value') AS w1,
           max(value) FILTER (path = 'root.raw.water.Wtot.value') AS wtot
    FROM stored_points GROUP BY ALL
)
WHERE coalesce(etot, miac1, miac2, hvac1, hvac2, th1, th2, mov1, w1, wtot) IS NOT NULL
