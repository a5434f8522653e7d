SELECT {{copied_columns}} FROM (SELECT *, {{renamed_columns}} FROM ({{matched_facts}}))
