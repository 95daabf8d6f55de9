"""The reports and jobs.

* ``profitability`` - line financials, margins, product, calendar and
  country profitability (extended basis).
* ``customers``     - customer counts, cohorts and customer value.
* ``stores``        - store size, footprint, channel and store reports.
* ``quality``       - repeats, quarantine and the integrity summary.
* ``tables``        - the written priced-line and wide sales tables.
* ``lookups``       - calendar labels, month numbers, segment lines.
* ``studies``       - whole studies exported as CSV file sets.
* ``approximate``   - sketch-based distinct counts and quantiles.
"""
