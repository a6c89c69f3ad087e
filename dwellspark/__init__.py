"""dwellspark: Spark jobs that turn crawled apartment listings into a warehouse.

Saved search-result pages and staged CSV files become raw listing rows; raw
rows are deduplicated, parsed, validated and priced per square meter; clean
rows load a star schema for BI and an append-only wide table for model
training. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
