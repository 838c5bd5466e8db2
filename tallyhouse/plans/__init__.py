"""Predefined queries and jobs over a data folder, each a function of ``(spark, data_dir)``.

Plans only select inputs and parameters; the logic lives in the other packages. Plans that write output take a
``folder``, which defaults to a new one under ``spark.checkpoint.dir``.
"""
