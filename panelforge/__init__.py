"""panelforge: a small-area panel toolkit built on Spark DataFrames.

The package turns monthly prescribing extracts, practice registrations and
area files into an area-by-year panel, and runs the panel's profiling,
fixed-effects / instrumental-variable models and spatial diagnostics as Spark
jobs.  Every function takes and returns DataFrames (or Columns); only small
k x k matrices and a handful of result rows ever reach the driver.

Sub-packages
------------
``sources``    typed scans of the input tables, CSV readers and sinks, the
               remote extract source and polygon explosion.
``functions``  column expressions and aggregates with the panel's
               missing-value rules (strict sums, modal values, fiscal years).
``operators``  relational building blocks: spending totals, apportionment,
               geography harmonisation, profiling, models, spatial tests.
``plans``      composite jobs: the panel, the reports and the whole study.
``streaming``  incremental maintenance of spending totals.
"""

__version__ = "0.1.0"
