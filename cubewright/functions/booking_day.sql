CASE
    WHEN {{is_sold}} OR upper(status) IN ('RETURNED', 'CLOSED') THEN last_del_status_dt
    WHEN upper(status) = 'REJECTED' THEN last_rej_status_dt
END
