-- The streamed station-hour table must equal the batch dedupe over all rows.
{{observation_dedupe}}
