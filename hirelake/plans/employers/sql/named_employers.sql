-- Shared: the employers with their normalised name.
SELECT *, regexp_replace(trim(lower(empl_name), ' '), ' +', ' ', 'g') AS name FROM employers
