"""Reusable DataFrame operators the reports are built from.

* ``financials`` - price lines on the extended or unit basis; margin bands.
* ``dimensions`` - size-checked broadcast joins to products, stores, calendar.
* ``summaries``  - profitability and revenue measure sets.
* ``rollup``     - aggregate lines to the customer grain before the join.
* ``ranking``    - rank and top-n within groups, ties kept.
* ``matrix``     - period matrices by conditional sums.
* ``components`` - connected components of a table of links.
* ``communities`` - communities of a weighted graph, by modularity.
"""
