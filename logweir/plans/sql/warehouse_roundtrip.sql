SELECT * FROM curated_log_details
