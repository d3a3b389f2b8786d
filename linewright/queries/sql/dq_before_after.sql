WITH clean_text AS MATERIALIZED (
    SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM ({{clean_orders}})
)
SELECT *, {{quotient: 100 * (issues_before - issues_after); issues_before}} AS resolved_pct
FROM ({{issues: raw_order_lines}}) AS dirty (defect_type, issues_before)
JOIN ({{issues: clean_text}}) AS clean (defect_type, issues_after) USING (defect_type)
