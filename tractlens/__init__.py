"""tractlens: small-area health and equity analytics on Apache Spark.

The library turns the raw public tables of a small-area health study
(tract health measures, social vulnerability, boundaries, survey
estimates, hospitals, readmissions, shortage areas and infant mortality)
into a typed star schema and a set of data products, using only Spark
DataFrame operations so that every step partitions and scales with the
data.

Layout:

* ``sources``   reading the raw tables, CSV export, ingest manifest
* ``functions`` Column-level helpers: parsing, sentinels, geodesy, statistics
* ``operators`` DataFrame-level building blocks: dedupe, weighted rates,
                distributed ranks, min-max scaling, nearest and radius joins,
                rank statistics, data-quality checks
* ``plans``     the named loads, data products and analyses
* ``streaming`` the streaming ingest of the measure feed
"""

__version__ = "0.1.0"
