SELECT column_name, unnest(profile)
FROM (
    UNPIVOT (
        SELECT {
            row_count: count(*),
            null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            empty_count: if(
                typeof(min(COLUMNS(*))) = 'VARCHAR', count(if(COLUMNS(*)::TEXT = '', 1, NULL)), NULL
            ),
            max_length: if(
                typeof(min(COLUMNS(*))) = 'VARCHAR', max(length(COLUMNS(*)::TEXT))::INTEGER, NULL
            )
        } AS '\0'
        FROM sales_order_item_accum_facts
    )
    ON COLUMNS(*) INTO NAME column_name VALUE profile
)
