"""Jobs: each a (spark, tables_dir) function returning its result DataFrame."""
