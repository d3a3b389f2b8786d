-- A standardised identifier.
upper(trim(@1, ' '))
