"""Named analytic jobs. Each takes ``(spark, root)`` -- ``root`` is the folder holding the input
Parquet tables -- and returns a lazy DataFrame; fitted statistics are computed on the way."""
