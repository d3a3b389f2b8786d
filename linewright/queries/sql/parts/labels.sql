-- The four labels, standardised.
{{label: ship_mode}} AS ship_mode, {{label: segment}} AS segment,
{{label: region}} AS region, {{label: category}} AS category
