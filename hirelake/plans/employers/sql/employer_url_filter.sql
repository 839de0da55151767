SELECT * FROM employers WHERE contains(empl_url, 'jobs.example')
