"""Spark analytics over raw book text, social-media post dumps and stock-market files.

The package turns delivered text lines into typed DataFrames and answers
questions about them: word totals and rankings per book file, author
counts, posting activity by hour, mean post length, the most traded
sector of each year and the fastest-growing company of each sector and
year, plus quarantine reports, incremental merges and streaming versions.

Layout:

* ``functions``  column expressions (parsing, cleaning, tokenizing)
* ``sources``    table readers, line-table loaders and report sinks
* ``operators``  reusable relational building blocks (ranking, joins,
  connected components)
* ``plans``      the analyses, each a ``DataFrame -> DataFrame`` function
* ``streaming``  Structured Streaming and incremental-merge jobs
* ``analyses``   every analysis as a ``(spark, data_dir)`` entry point
* ``cli``        a ``spark-submit`` command line
"""

__version__ = "0.1.0"
