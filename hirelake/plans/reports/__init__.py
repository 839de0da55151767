"""The five standard reports: companies, all vacancies, average, above average, keywords."""
