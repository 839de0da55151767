SELECT * FROM employers WHERE regexp_matches(lower(empl_name), 'маркет|софт|логистик|строй|фарм|энерго')
