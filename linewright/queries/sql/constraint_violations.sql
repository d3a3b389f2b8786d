SELECT * FROM (
    UNPIVOT (
        SELECT {{violation_counts}}
        FROM (SELECT * REPLACE ({{dates}}, {{signed_numbers}}) FROM raw_order_lines)
    )
    ON COLUMNS(*) INTO NAME constraint_name VALUE violations
)
