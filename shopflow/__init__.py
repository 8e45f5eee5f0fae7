"""shopflow: clickstream ingestion and analytics for a web shop, written as Spark jobs.

The package turns the raw message log of a shop's event topic into cleaned events, a product
catalog that doubles as a name-lookup work queue, user-agent attributes, address locations and
sales summaries. Every job is a function from DataFrames to DataFrames, so the same code runs
in batch jobs and inside Structured Streaming micro-batches. Importing the package has no side
effects; paths and settings are always arguments.
"""

__all__ = ["schemas"]
