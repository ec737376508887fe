"""End-to-end jobs: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (one
``<table>.parquet`` per table) and composes operators into one lazy plan.
"""
