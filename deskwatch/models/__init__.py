"""Machine learning and statistical scoring models, built with Spark ML and plain aggregations."""
