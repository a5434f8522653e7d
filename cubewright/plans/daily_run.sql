('daily', '2023-07-04', 'infinity', '2023-07-05', '2023-07-05 06:00:00')
