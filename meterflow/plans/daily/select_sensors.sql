SELECT site_id, topic, seq, sensor, ts, value FROM usable
WHERE topic = 'electrical' AND sensor IN ('MiAC1', 'MiAC2')
   OR topic = 'hvac' AND sensor IN ('HVAC1', 'HVAC2')
   OR topic = 'thermo' AND sensor IN ('TH1', 'TH2')
