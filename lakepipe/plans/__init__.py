"""Jobs that write data (extract, transform, load, export) and the pipeline run that orchestrates them."""
