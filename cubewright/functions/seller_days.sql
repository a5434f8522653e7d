sla_max_days - if(sla_max_days > 0, 3, 0)
