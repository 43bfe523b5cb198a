"""Runnable jobs and reports.

Every public function takes a Spark session and the input table directory, and returns its result as a DataFrame.
Functions that write output accept an `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
