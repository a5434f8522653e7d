(upper(status) IN ('DELIVERED', 'COMPLETE')) IS TRUE
