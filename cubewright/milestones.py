"""Fact table date columns for each order item milestone. DC stands for distribution centre."""

CREATED = "item_created_at_dt"
PLACED = "last_placed_dt"
CONFIRMED = "last_confirm_status_dt"
IN_PROGRESS = "last_inprogress_dt"
READY_TO_SHIP = "last_ready_to_ship_dt"
AT_DC = "first_at_dc_dt"
LAST_AT_DC = "last_at_dc_dt"
SHIPPED = "last_shipped_dt"
FIRST_DELIVERED = "first_del_status_dt"
DELIVERED = "last_del_status_dt"
REJECTED = "last_rej_status_dt"
CANCELED = "last_can_status_dt"
BEING_RETURNED = "last_being_returned_dt"
RETURNED = "last_return_status_dt"
REFUNDED = "last_refunded_dt"
DC_SCHEDULED = "last_dc_scheduled_dt"
DC_CANCELED = "last_dc_canceled_dt"
DC_REJECTED = "last_dc_rejected_dt"
DC_RETURNED = "last_dc_returned_dt"
BACK_AT_SELLER = "last_dc_returned_to_seller_dt"

# An item is closed on the earliest of these dates.
CLOSING = (FIRST_DELIVERED, REJECTED, CANCELED)
