"""End-to-end pipelines built from the operators, DataFrame in, DataFrame out."""
