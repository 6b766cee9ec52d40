"""paylens: Spark jobs that clean an online shop's raw CSV drops and report revenue.

``paylens.plans.jobs`` holds one job per report, each ``job(spark, source_dir)``
returning a DataFrame; ``paylens.plans.etl`` runs the whole batch and writes
the reports; ``paylens.streaming`` keeps tables current as files land.
"""
