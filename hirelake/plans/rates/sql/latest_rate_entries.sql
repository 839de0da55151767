-- Shared: each code's last usable entry.
SELECT * FROM ({{rate_entries}}) QUALIFY turn = max(turn) OVER (PARTITION BY cur_code)
