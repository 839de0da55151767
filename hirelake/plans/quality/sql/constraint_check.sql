SELECT * FROM ({{not_null_check}})
UNION ALL SELECT * FROM ({{max_length_check}})
UNION ALL SELECT * FROM ({{unique_check}})
UNION ALL SELECT * FROM ({{foreign_key_check}})
