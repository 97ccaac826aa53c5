"""fallwatch: Spark jobs for a senior balance-assessment service.

The service publishes two topics and keeps one table of raw step taps:

* a change feed of a key-value store, whose ``Customer`` sorted set holds
  customer profiles as base64-encoded JSON members;
* a topic of fall-risk scores, one JSON message per scored test;
* step taps, one row per tap a staff member records during a test.

The library decodes both topics, joins scores to the customers' birth years
whichever record arrives first, publishes keyed JSON for a live graph, and
derives the assessment, audit and reporting tables around that flow.  Every
transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's own functions, so the same code runs on batch tables and on
Structured Streaming sources.

Packages:

* ``fallwatch.functions`` - column expressions (decoding, parsing, time).
* ``fallwatch.sources`` - topic and table readers and writers.
* ``fallwatch.operators`` - reusable distributed operators (ordinals over
  hot keys, band joins, connected components, global ranks).
* ``fallwatch.plans`` - the jobs, one function per job taking
  ``(spark, data_dir)`` plus the pure transforms they are built from.
* ``fallwatch.streaming`` - streaming runners, sinks and stateful jobs.
"""

__version__ = "0.1.0"
