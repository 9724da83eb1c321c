"""End-to-end reports.  Each job takes ``(spark, base)`` where ``base`` is a
folder holding the input tables as Parquet, and returns a DataFrame.

* ``trend``      - the five-year segment trend report and reports on its matches
* ``matchers``   - per-ticket matches, counts and trends under each matching rule
* ``complaints`` - the complaint summary and company/product reports
* ``quality``    - field readings, unmatched tickets, matcher agreement, drift
* ``approx``     - heavy segments and total quantiles
* ``sgd``        - the trend fitted by stochastic gradient descent
* ``merge``      - merging yearly count vectors of separate load slices

``sql/`` holds, per query, DuckDB SQL that states its expected result; the
tests compare each job with it.
"""
