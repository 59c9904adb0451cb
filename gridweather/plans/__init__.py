"""Jobs: end-to-end plans over the landed tables, each taking (spark, root)."""
