"""ledgerspark: curation and auditing of versioned, hierarchical financial statements on Spark.

Operators are pure ``DataFrame -> DataFrame`` functions (``operators``),
composed into jobs (``plans``), fed by landed tables and archive readers
(``sources``) and by incremental loads (``streaming``).
"""

__version__ = "0.1.0"
