('backfill', '2023-01-01', 'infinity', '2023-06-01', '2023-07-05 06:00:00')
