SELECT DISTINCT * FROM {fact_append}
