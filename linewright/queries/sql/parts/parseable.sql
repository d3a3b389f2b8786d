-- Whether the raw row @1 has a usable key and four well-spelled numbers.
(@1.row_id >= 0
 AND {{is_decimal: {{bare: @1.sales}} }}
 AND regexp_full_match(@1.quantity, ' *-?[0-9]+ *')
 AND {{is_decimal: trim(@1.discount, ' ')}}
 AND {{is_decimal: {{bare: @1.profit}} }})
