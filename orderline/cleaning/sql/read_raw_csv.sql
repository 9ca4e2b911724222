SELECT * EXCLUDE record_number FROM (${accepted_records})
