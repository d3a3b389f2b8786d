-- What a raw amount adds to a dirty total. Padding makes it null.
{{amount: regexp_replace(@1, '[$,]', '', 'g')}}
