"""Row-level expression builders.

They take and return Spark SQL strings, so they work in ``selectExpr``, ``where``, ``expr`` and
``spark.sql``, in both batch and streaming queries. None depends on the session time zone.
"""
