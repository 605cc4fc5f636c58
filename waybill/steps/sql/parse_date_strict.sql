SELECT id_date, full_date, parsed_date FROM parsed_dates
