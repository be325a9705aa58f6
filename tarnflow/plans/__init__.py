"""Predefined pipelines that run the jobs and reports on a directory of recorded topics and tables.

Every public function of a subpackage takes ``(spark, data_dir)``, runs to completion, and returns
its result as a DataFrame. Output is written to a new lake under ``spark.checkpoint.dir``, so runs
are isolated from each other. The ``.sql`` file of the same name defines the expected result in DuckDB SQL.
"""
