SELECT m.id, m.name, c.class_id FROM members m JOIN member_classes c
  ON m.id = c.id AND c.arrival_ts BETWEEN m.arrival_ts - INTERVAL 1 HOUR AND m.arrival_ts + INTERVAL 1 HOUR
