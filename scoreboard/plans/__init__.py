"""Jobs over whole tables: read-only queries (reports), refresh jobs (jobs) and the daily replay (replay)."""
