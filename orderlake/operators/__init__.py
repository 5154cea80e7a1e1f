"""``DataFrame -> DataFrame`` building blocks.

* ``dedup``      - newest version per key.
* ``cleanse``    - row-level cleaning of the five feeds and their current versions.
* ``merge``      - upserts, type 2 merges, history replay and change logs.
* ``star``       - customer, product, store and date dimensions and the sales fact.
* ``kpis``       - monthly order KPIs, basket sizes, customer value.
* ``stats``      - exact lower median and other order statistics that stay distributed.
* ``cohorts``    - acquisition cohorts, retention and the cohort grid.
* ``rfm``        - recency, frequency and spend scores and segments.
* ``quality``    - rule-driven quality checks and the gate.
* ``runs``       - reports over run, error, metric, quality and mark logs.
* ``reconcile``  - order totals, broken references, layer counts, missed changes, landings.
* ``frames``     - small shared DataFrame helpers.
"""
