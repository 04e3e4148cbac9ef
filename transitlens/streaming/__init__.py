"""Message topics: decode, enrich, flatten, publish, and the streaming ingest and refresh jobs."""
