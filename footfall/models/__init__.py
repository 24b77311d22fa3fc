"""Models that are fitted with Spark aggregates and applied as joins or column expressions."""
