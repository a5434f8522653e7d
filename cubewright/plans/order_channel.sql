SELECT sales_item_key, item_updated_at_ts, order_channel FROM ({{item_classification}})
