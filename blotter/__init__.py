"""blotter: Spark jobs for large tables of dated, geolocated police incident reports.

The library is a set of functions from DataFrames to DataFrames (``operators``,
``functions``), readers and writers for raw extracts (``sources``), MLlib models
(``models``), streaming variants of the loading jobs (``streaming``) and named jobs
that read a folder of tables and return one result table each (``plans``).

The caller owns the SparkSession; nothing here creates one except
``blotter.session.build_session``, a convenience for scripts and tests.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
