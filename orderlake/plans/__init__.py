"""Jobs ``(spark, source_dir, ...) -> DataFrame``: read source tables, compose operators, write
the lake and return the result.

* ``bronze``     - incremental landing, extract, landing history, schema log, compaction.
* ``silver``     - current cleaned state per feed, upserted into silver tables.
* ``customers``  - type 2 customer history, replay and change log.
* ``gold``       - star schema, KPIs, cohorts, RFM and dashboard views.
* ``sales``      - sales by store and category, and by the customer's tier.
* ``quality``    - the rule suite, active rules and the gate.
* ``ops``        - run, error, metric and quality-log reports and the overview.
* ``reconcile``  - cross-table checks.
* ``runlog``     - the log that warehouse runs keep in their lake.
* ``warehouse``  - every layer in order.
* ``evolve``     - appends that add columns.

``<query>.sql`` beside these modules states a query's expected result in DuckDB SQL over the
source tables; the tests compare each query with it.
"""
