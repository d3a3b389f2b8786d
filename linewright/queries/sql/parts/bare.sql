-- An amount without currency signs and outer spaces.
trim(regexp_replace(@1, '[$,]', '', 'g'), ' ')
