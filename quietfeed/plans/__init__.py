"""Jobs: each public function takes ``(spark, folder)`` and returns a DataFrame
computed from the parquet tables in that folder."""
