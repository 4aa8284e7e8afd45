"""Business-facing billing reports. Each report takes a SparkSession and the warehouse folder."""
