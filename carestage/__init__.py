"""carestage: load, clean and check healthcare data with Spark.

The library lands raw extracts (sheets, database tables, JSON exports and a
paged HTTP feed) in a raw namespace, publishes typed staging views over them,
checks those views with declared data tests, and answers analytic questions
over the staged data.  Every job is a DataFrame or Structured Streaming plan;
nothing passes table rows through the Spark driver.

Layout:

* ``functions``  - column expressions shared by batch and streaming jobs
* ``operators``  - reusable DataFrame transformations (cleaning, checks,
  latest-per-key, group ranks and medians, sketches, graphs, models)
* ``sources``    - readers and writers: CSV sheets, JDBC tables, JSON Lines,
  the paged HTTP feed, and the raw/staging catalog
* ``plans``      - the jobs themselves, each ``job(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
