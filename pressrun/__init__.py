"""pressrun: a Spark-native warehouse job for daily news-article feeds.

The package turns landed news-API responses into an analysis-ready star schema
(a source dimension and an article fact), measures data quality per batch date,
and answers the analytical questions asked of that warehouse.  Everything runs as
DataFrame / Spark SQL plans; Python code inside tasks is limited to a couple of
Arrow-batched helpers (Unicode normalisation, JSON-array file writing).

Sub-packages:

* ``functions`` - column expressions (blank tests, URL rule, publication times).
* ``operators`` - DataFrame -> DataFrame steps (cleaning, dedup, star, metrics).
* ``sources``   - readers and writers (API pages, raw zone, warehouse tables).
* ``plans``     - composite daily jobs built from the operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - one entry point per named query, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
