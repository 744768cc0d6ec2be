"""reelstats: movie-rating analytics on Spark.

Every analysis is a function from DataFrames to a DataFrame made of Spark's
built-in expressions, so Catalyst plans it and whole-stage code generation
runs it.  The package is laid out as:

* ``sources``    -- declared schemas, table readers, text scans, landed-line parsing
* ``functions``  -- column expressions (event time, age bands, genres, formatting)
* ``operators``  -- reusable DataFrame steps (aggregates, dimension versions, joins, top-k)
* ``plans``      -- the analyses themselves, each a composition of operators
* ``streaming``  -- Structured Streaming versions of ingest and running aggregates
* ``jobs``       -- one ``(spark, tables_dir)`` entry point per analysis
"""

__version__ = "0.1.0"
