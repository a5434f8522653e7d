if(mobile_order = 1, 'App', 'Website')
