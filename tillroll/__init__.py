"""tillroll: batch and streaming sales analytics on Spark.

Loads fixed-width store sales files and a customer export, accounts for
every rejected record, joins sales to customers without losing unmatched
rows, computes exact revenue summaries per customer, product and month,
flags unusual sales and sharp monthly swings, and publishes the results.
"""

__version__ = "0.1.0"
