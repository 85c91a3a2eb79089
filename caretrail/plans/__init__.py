"""Jobs over a landing folder: the stored layers and the reports, as (spark, tables_dir) functions."""
