"""Built-in jobs for the property, customer, flower and point tables.

Each job takes a SparkSession and the source data directory, and returns a DataFrame. Its keyword-only
arguments are job options, exposed as CLI flags.
"""
