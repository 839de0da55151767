-- Shared: whether title or requirements mention one of the default keywords.
regexp_matches(lower(concat_ws(' ', vac_name, vac_requirements)), 'программист|разработчик|python')
