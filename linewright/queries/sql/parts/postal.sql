-- A trimmed postal code without a trailing ".0".
regexp_replace(trim(@1, ' '), '\.0$', '')
