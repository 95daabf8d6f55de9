"""ledgerlens: retail profitability, customer cohort and store analytics on Spark.

Every report is a plain function from input DataFrames to a result DataFrame.
Nothing is collected to the driver; each report is one lazy logical plan that
Catalyst optimises (filter pushdown, column pruning, broadcast of the small
fixed-size dimensions) and the executors run.

Subpackages:

* ``sources``   - declared table schemas, table loading, CSV report export.
* ``functions`` - column expressions: exact money, margin bands, cohorts, months.
* ``operators`` - reusable DataFrame operators built from those expressions.
* ``plans``     - the reports and data-preparation jobs themselves.
* ``streaming`` - Structured Streaming and incremental versions of the jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
