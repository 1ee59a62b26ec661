"""Spark job definitions.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The individual steps
are plain DataFrame transformations and can be used independently.
"""
