LEFT JOIN days created ON created.day = item_created_at_dt
LEFT JOIN days placed ON placed.day = last_placed_dt
LEFT JOIN days confirmed ON confirmed.day = last_confirm_status_dt
LEFT JOIN days in_progress ON in_progress.day = last_inprogress_dt
LEFT JOIN days ready ON ready.day = last_ready_to_ship_dt
LEFT JOIN days at_dc ON at_dc.day = first_at_dc_dt
LEFT JOIN days last_at_dc ON last_at_dc.day = last_at_dc_dt
LEFT JOIN days shipped ON shipped.day = last_shipped_dt
LEFT JOIN days delivered ON delivered.day = last_del_status_dt
LEFT JOIN days rejected ON rejected.day = last_rej_status_dt
LEFT JOIN days canceled ON canceled.day = last_can_status_dt
LEFT JOIN days on_return ON on_return.day = last_being_returned_dt
LEFT JOIN days returned ON returned.day = last_return_status_dt
LEFT JOIN days dc_scheduled ON dc_scheduled.day = last_dc_scheduled_dt
LEFT JOIN days dc_canceled ON dc_canceled.day = last_dc_canceled_dt
LEFT JOIN days dc_rejected ON dc_rejected.day = last_dc_rejected_dt
LEFT JOIN days dc_returned ON dc_returned.day = last_dc_returned_dt
LEFT JOIN days at_seller ON at_seller.day = last_dc_returned_to_seller_dt
