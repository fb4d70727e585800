SELECT selection_id, nullif(COLUMNS(* EXCLUDE (selection_id)), []) FROM slicer_selections
