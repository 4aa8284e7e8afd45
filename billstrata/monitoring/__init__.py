"""Run log reports. Each report takes a SparkSession and the warehouse directory."""
