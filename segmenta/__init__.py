"""segmenta: clean, segment and profile coded case-report tables on Spark.

The package turns a versioned feed of coded case reports into a current-case
table, cleans it into numeric and categorical features, segments the cases with
k-means (numeric) or a distributed k-modes (categorical), and profiles the
segments. Every operator is a DataFrame -> DataFrame function or a small
estimator whose heavy work runs as Spark aggregations; only statistics,
centres, modes and curves ever reach the Spark driver.

Subpackages:

* ``functions``  column expressions (text keys, strict dates, coded flags, catalog recoding)
* ``sources``    feed tables, delimited upload files, writers and the snapshot store
* ``operators``  feed versioning, cleaning, features, clustering and profiles
* ``plans``      end-to-end numeric and categorical segmentations
* ``streaming``  Structured Streaming jobs over the feed
* ``jobs``       one ``(spark, base_dir)`` job per published query
"""

__version__ = "0.1.0"
