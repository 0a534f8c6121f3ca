"""Territorial service indicators and regional briefs on Spark.

The package turns the case and contact extracts of a victim-support programme into
territorial indicators (people admitted, people served and attentions given) per
service and per commune, province, region and electoral district, writes one
workbook per territory and fills one brief per region.

Layout:

* ``sources``   - typed readers for the extracts, the workbook decoder.
* ``functions`` - Column-level helpers: region names, labels, Spanish dates, text folding.
* ``operators`` - DataFrame -> DataFrame building blocks (indicators, centres, sheets, ...).
* ``sinks``     - executors that write workbooks and documents and return manifests.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``plans``     - runnable jobs of ``(spark, tables_dir)`` that read a table folder.
"""

__version__ = "0.1.0"
