"""factloom: mine subject-predicate-object statements from article collections with Spark.

The package is organised as plain ``DataFrame -> DataFrame`` functions:

* ``sources``   – readers for term lists, article XML records, search replies and evidence CSV.
* ``functions`` – column expressions (phrase keys, hashtags, JSON/CSV rendering, dates).
* ``operators`` – table-level transformations (extraction, matching, store maintenance, graph).
* ``plans``     – runnable jobs that read named tables from a folder and compose operators.
* ``streaming`` – Structured Streaming versions of the chat and evidence feeds.
"""

__version__ = "0.1.0"
