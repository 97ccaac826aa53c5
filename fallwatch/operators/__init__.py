"""Reusable distributed operators that Spark does not ship as one call.

* ``ordered`` - row numbers, previous values and forward fills per key that
  stay parallel when one key holds a large share of the rows;
* ``ranking`` - exact ranks inside a few huge groups via a global sort;
* ``bandjoin`` - equi-joins with a time tolerance, without all pairs of a key;
* ``components`` - connected components of a large graph.
"""
