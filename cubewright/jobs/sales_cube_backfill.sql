{{sales_cube}}
