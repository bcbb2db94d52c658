"""Jobs over the raw lake tables, each a function of (spark, folder of tables)."""
