"""Job-market analytics on Spark: load postings, curate them, report on pay and model salaries."""

__version__ = "0.1.0"
