dc_canceled.week_no - at_dc.week_no AS atdc_to_dccanceled_wk,
dc_returned.week_no - at_dc.week_no AS atdc_to_dcreturned_wk,
dc_scheduled.week_no - at_dc.week_no AS atdc_to_dcscheduled_wk,
delivered.week_no - at_dc.week_no AS atdc_to_delivered_wk,
rejected.week_no - at_dc.week_no AS atdc_to_rejection_wk,
returned.week_no - at_dc.week_no AS atdc_to_returned_wk,
dc_returned.week_no - on_return.week_no AS beingreturn_to_dcreturned_wk,
rejected.week_no - on_return.week_no AS beingreturn_to_returned_wk,
at_dc.week_no - created.week_no AS creation_to_atdc_wk,
canceled.week_no - created.week_no AS creation_to_canceled_wk,
confirmed.week_no - created.week_no AS creation_to_confirmed_wk,
dc_returned.week_no - created.week_no AS creation_to_dcreturned_wk,
delivered.week_no - created.week_no AS creation_to_delivered_wk,
rejected.week_no - created.week_no AS creation_to_rejection_wk,
returned.week_no - created.week_no AS creation_to_returned_wk,
at_seller.week_no - dc_canceled.week_no AS dccancled_to_dcreturntoseller_wk,
at_seller.week_no - dc_rejected.week_no AS dcrejected_to_dcreturntoseller_wk,
at_seller.week_no - dc_returned.week_no AS dcreturned_to_dcreturntoseller_wk,
ready.week_no - in_progress.week_no AS inprogress_to_readytoship_wk,
delivered.week_no - in_progress.week_no AS inprogress_to_delivered_wk,
at_dc.week_no - ready.week_no AS readytoship_to_atdc_wk,
delivered.week_no - ready.week_no AS readytoship_to_delivered_wk,
dc_rejected.week_no - rejected.week_no AS rejected_to_dcrejected_wk,
dc_returned.week_no - returned.week_no AS returned_to_dcreturned_wk,
at_seller.week_no - on_return.week_no AS beingreturned_to_returntoseller_wk,
in_progress.week_no - confirmed.week_no AS confirmed_to_inprogess_wk
