"""Named queries and jobs that run against a data directory.

Every public function in these modules takes a SparkSession and the directory of input tables, and
returns a DataFrame. Those that write output also take an ``output_dir``; if it is omitted, they
write to a temporary directory that lasts until the application exits.
"""
