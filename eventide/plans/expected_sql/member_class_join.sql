SELECT a.id, a.name, b.class_id FROM members a JOIN member_classes b ON a.id = b.id
