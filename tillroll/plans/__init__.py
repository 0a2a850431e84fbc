"""Runnable jobs over a folder of tables: read queries and the refresh jobs."""
