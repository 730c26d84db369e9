"""tallyframe: product and business analytics on Spark DataFrames.

Generic operators live in :mod:`tallyframe.operators`, column expressions in
:mod:`tallyframe.functions`, readers and writers in :mod:`tallyframe.sources`,
and the ready-made reports for ticket sales, in-game purchases, a catering
market and a pet-walking service in :mod:`tallyframe.plans`.
"""

__version__ = "0.1.0"
