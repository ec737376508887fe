"""kontor: ERP analytics on Spark.

The package turns ERP extracts (a wide process ledger, a part-supplier master,
demand forecasts, contract shards, staged customer master data, party lists and
revenue sheets) into reports: stock optimization, payment timeliness, single
sourcing, latest contracts, master-data validation, duplicate detection and
revenue anomalies.

Layout:

- ``kontor.sources``    readers and writers (declared table schemas, tenant
                        scans, delimited Latin-1 files, sheet sets, reports)
- ``kontor.functions``  column expressions shared by the operators (rounding,
                        month arithmetic, text normalization, string similarity)
- ``kontor.operators``  ``DataFrame -> DataFrame`` building blocks, one module
                        per business area
- ``kontor.plans``      end-to-end jobs ``job(spark, tables_dir) -> DataFrame``
                        that read the tables and compose the operators
- ``kontor.streaming``  incremental jobs (streamed payment rates, batch-wise
                        contract merge)

``python -m kontor --list`` names the jobs; ``python -m kontor JOB TABLES_DIR
OUTPUT`` runs one and writes its result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
