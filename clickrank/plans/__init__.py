"""Batch jobs of ``(spark, data_dir, ...)`` and the reference SQL they are tested against."""
