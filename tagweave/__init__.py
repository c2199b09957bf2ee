"""tagweave: article and tag analytics on Spark.

The package turns landed article feeds and topic logs into a merged article
store, extracts tags from inconsistent JSON, ranks tag popularity into stored
snapshots, finds the trending tags of each micro-batch and maintains a live
leaderboard.  Everything is expressed with DataFrame, Spark SQL and Structured
Streaming primitives so that the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   - table readers with declared schemas, topic and CSV connectors.
* ``functions`` - column expressions: strict JSON access, tag rules, UTC time.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks for each job.
* ``plans``     - runnable jobs and named queries over a folder of tables.
* ``streaming`` - Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
