"""Complete batch jobs. Each job takes a SparkSession and the folder holding its input
tables (plus its own parameters) and returns the result as a DataFrame."""
