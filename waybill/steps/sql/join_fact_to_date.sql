SELECT metric, fact_id, date_id, full_date, value FROM loaded_facts
