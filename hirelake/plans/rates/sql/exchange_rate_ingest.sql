SELECT cur_code, cur_rate FROM ({{latest_rate_entries}})
