"""Read-only data quality audits. Each audit takes a SparkSession and the warehouse directory."""
