"""slotwise: booking and site-traffic analytics on Apache Spark.

Every job is a plain function from DataFrames (and parameters) to a
DataFrame, so jobs compose with ``DataFrame.transform`` and run the same
way on a laptop and on a large cluster.  Sub-packages:

* ``sources``   - typed table readers and sinks (parquet, JSON lines, snapshots)
* ``functions`` - column expressions shared by the jobs (text, time, JSON)
* ``operators`` - the jobs themselves: intake, reports, availability,
  storage rules and notification outboxes
* ``plans``     - end-to-end jobs that validate, store and write side tables
* ``streaming`` - Structured Streaming versions of intake and reports

Any job also runs from a shell: ``python -m slotwise JOB ROOT``.
"""

__version__ = "0.1.0"
