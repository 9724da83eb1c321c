"""curbline: address-to-segment matching and ticket/complaint reporting on Spark.

The library assigns parking tickets to street segments by street name, side
of the street and house number, counts them per segment and year, fits a
least-squares trend to each segment, and summarizes consumer complaints by
product, year and company.  Every step is a DataFrame transformation, so the
work is planned by Catalyst and runs distributed on the cluster.

Sub-packages:

* ``functions`` - column expressions (number readings, year cuts, codes, slopes)
* ``sources``   - table loaders, CSV/text scans, the street-index parser, sinks
* ``operators`` - matchers (ceiling, first range, all ranges), range lookups,
                  aggregations and zero filling
* ``plans``     - end-to-end reports built from the operators
* ``streaming`` - incremental versions of the reports over arriving files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
