if(mobile_order IN (0, 1), {{platform_label}}, NULL) || if(in_store, '_' || store_name, '')
