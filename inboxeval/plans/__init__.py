"""End-to-end jobs.  Each takes a SparkSession and the folder holding the input tables, plus optional
parameters, and returns a lazy DataFrame; nothing is collected to the driver."""
