SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), 'Nan') AS '\0' FROM cleansed_log_details
