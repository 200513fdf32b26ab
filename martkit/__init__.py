"""Sales reports, data-mart loads and pharmacy test data on Apache Spark."""
