"""Preparation of language-model training data as Spark jobs.

Each module holds one operator over document or conversation tables, the job that applies it
to a data folder (``job(spark, data_dir)``) and the reasons for its plan."""
