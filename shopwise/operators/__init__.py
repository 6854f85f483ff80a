"""DataFrame -> DataFrame transformations, one module per subject.

``loyalty`` (purchases, menu, members), ``ledger`` (allocations and
transactions), ``weekly_sales`` (cleaning and period comparisons),
``clickstream`` and ``funnel`` (web events), ``graph`` (page transitions,
paths and rank), ``model`` (purchase prediction), ``forecast`` (weekly sales
counterfactual) and ``segments`` (ledger behaviour segments). Operators are
lazy: they build plans and never collect rows.
"""
