"""quarry: Spark-native building blocks for the data work around applied machine learning.

Tables are profiled, cleaned and turned into features, models are fitted and scored, and the
results are written as answer tables -- all as DataFrame plans that Catalyst optimises and that
partition across a cluster.

Sub-packages:

* ``sources``   -- reading and writing tables, answer tables.
* ``functions`` -- Column -> Column scalar helpers (text, dates, parsing, arrays).
* ``operators`` -- reusable DataFrame operators (ordered scans, profiling, encoders,
  models, clustering, similarity search, graph iteration, evaluation).
* ``plans``     -- the named analytic jobs, one module per input table family.
* ``streaming`` -- incremental jobs built on Structured Streaming.
"""

__all__ = ["session"]
