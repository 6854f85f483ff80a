"""Customer and commerce analytics on Spark.

Four families of jobs, each a set of lazy DataFrame transformations:

* purchases and loyalty (spend, visit days, favourite items, points),
* allocations and ledger (nodes, stays, monthly closing balances),
* weekly sales (cleaning, period comparisons, shares, forecasts),
* clickstream (visits, product and category funnels, page ranks).

``shopwise.operators`` holds the transformations, ``shopwise.plans`` the
ready-made jobs that read the stored tables of a folder, ``shopwise.sources``
the declared schemas, loaders and writers, ``shopwise.functions`` shared column
expressions and ``shopwise.streaming`` the incremental versions of some jobs.
"""

__version__ = "0.1.0"
