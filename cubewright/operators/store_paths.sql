-- Every path from an in-store app record towards a store, however far it gets.
SELECT item_key, app.client_key, employee.store_key, store_name, in_store
FROM retail_app_order_items app
LEFT JOIN retail_app_employees employee ON employee.client_key = app.client_key
LEFT JOIN (SELECT *, true AS in_store FROM retail_app_stores) store
    ON store.store_key = employee.store_key
