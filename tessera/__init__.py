"""tessera: Spark-native analytics over tables, text and graphs.

The package is a library of ``DataFrame -> DataFrame`` functions:

* ``tessera.sources``   readers and writers (typed CSV/TSV, edge lists, JSON pages, published tables)
* ``tessera.functions`` column expressions (tokenizing, hashing, scaling, flags, fingerprints)
* ``tessera.operators`` relational, cleaning, chart-data, text, graph and learning operators
* ``tessera.plans``     complete jobs over a folder of Parquet tables, one function per report
* ``tessera.streaming`` incremental versions of the rating and n-gram jobs
"""

__version__ = "0.1.0"
