"""Models trained on shipments. Spark aggregates the examples, and scoring is a column expression."""
