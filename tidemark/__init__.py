"""tidemark: order-warehouse, clickstream and app-log analytics on Spark.

The package is a library of plain ``DataFrame -> DataFrame`` operators
(``tidemark.operators``), table and message-log readers and writers
(``tidemark.sources``), column helpers (``tidemark.functions``), streaming
forms of the jobs (``tidemark.streaming``) and the named jobs themselves
(``tidemark.plans``), each a function of ``(spark, table_dir)``.
"""

__version__ = "0.1.0"
