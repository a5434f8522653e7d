confirmed.work_no - placed.work_no AS places_to_confirmed,
in_progress.work_no - confirmed.work_no AS confirmed_to_inprogress,
ready.work_no - in_progress.work_no AS inprogress_to_rts,
delivered.work_no - ready.work_no AS rts_to_delivered,
at_dc.work_no - ready.work_no AS rts_to_atdc,
delivered.work_no - placed.work_no AS placed_to_delivered,
delivered.work_no - confirmed.work_no AS confirmed_to_delivered,
delivered.work_no - at_dc.work_no AS atdc_to_delivered,
delivered.work_no - in_progress.work_no AS inprogress_to_delivered,
confirmed.work_no - created.work_no AS creation_to_confirmed,
shipped.work_no - ready.work_no AS rts_to_shipped,
delivered.work_no - shipped.work_no AS shipped_to_deliver,
delivered.work_no - created.work_no AS creation_to_deliver,
rejected.work_no - created.work_no AS creation_to_reject,
returned.work_no - on_return.work_no AS beingreturned_to_returned,
canceled.work_no - created.work_no AS creation_to_cancel,
canceled.work_no - confirmed.work_no AS confirmed_to_cancel
