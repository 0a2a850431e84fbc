"""DataFrame-to-DataFrame operators: extracts, cleaning, rollups, views, queries, reports, measures."""
