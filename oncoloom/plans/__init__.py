"""Named queries. Each takes a session and a dataset folder and returns a DataFrame.

A curated store is a valid dataset folder, so queries that read only ``samples`` and ``variants``
can run on it directly. Queries never write to the folder: loads use a working copy under
``spark.checkpoint.dir``. The ``sql`` package holds reference implementations of the exact
(non-approximate) queries, used by the tests.
"""
