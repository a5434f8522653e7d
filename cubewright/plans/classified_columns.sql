{{booking_day}} AS operating_dt,
{{channel_label}} AS order_channel,
{{seller_days}} AS seller_sla,
{{defaulted_amounts}},
{{module_code}} AS shipping_by_module,
({{is_sold}})::INTEGER AS NIS_Value,
{{platform_label}} AS mobile_order
