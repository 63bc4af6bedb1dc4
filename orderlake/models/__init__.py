"""Small models trained by Spark aggregations and applied as column expressions."""
