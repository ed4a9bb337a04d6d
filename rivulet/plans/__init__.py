"""Jobs: each function takes a SparkSession and the folder holding the
landed tables, and returns the job's result as a DataFrame."""
