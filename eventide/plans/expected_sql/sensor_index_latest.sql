SELECT id AS doc_id, id, CAST(arg_max(ts, seq) AS VARCHAR) AS ts,
       CAST(max_by({'v': vc}, seq).v AS VARCHAR) AS vc FROM sensor_readings GROUP BY id
