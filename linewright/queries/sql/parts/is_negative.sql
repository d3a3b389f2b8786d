-- Whether text is a number with a leading minus.
regexp_matches(@1, '^ *-') AND regexp_full_match(translate(trim(@1, ' '), '$,-', ''), '[0-9]+\.?[0-9]*')
