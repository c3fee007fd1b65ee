-- The archive loses nothing, so it delivers what the responses deliver.
WITH {{_totals}}
FROM totals
