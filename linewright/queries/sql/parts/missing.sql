-- Whether text is null or a marker.
(lower(trim(coalesce(@1, ''), ' ')) IN ('', 'null', 'n/a', 'na', 'none'))
