SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM typed_order_lines
