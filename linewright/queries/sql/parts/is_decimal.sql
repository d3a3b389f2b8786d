-- Whether text is spelled like a decimal number.
regexp_full_match(@1, '-?[0-9]+\.?[0-9]*')
