SELECT 'line' AS kind, seq, line AS text, length(line)::INTEGER AS length, NULL::INTEGER AS level FROM text_lines
UNION ALL SELECT 'reading', seq, id, length(id)::INTEGER, vc FROM sensor_readings
