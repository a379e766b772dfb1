"""linkdex: friendship-graph analytics and comma-separated text indexing on Spark.

The package is organised by role:

* ``linkdex.sources``   -- readers for the friendship log, line tables and text files, and the text sink.
* ``linkdex.functions`` -- column expressions (tokenising, id and date parsing, list formatting).
* ``linkdex.operators`` -- DataFrame -> DataFrame building blocks (edges, pairs, ages, indexes, sketches).
* ``linkdex.plans``     -- end-to-end jobs and reports that read a data directory.
* ``linkdex.streaming`` -- incremental and Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
