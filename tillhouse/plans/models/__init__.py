"""Machine learning jobs on sales data. Models are fitted with Spark aggregates and MLlib, never on collected rows."""
