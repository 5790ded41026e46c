"""pagetables: typed tables from crawled web pages, on Spark.

* ``functions`` — the per-page HTML helper, Arrow extraction UDFs and native text
  functions;
* ``sources``   — table readers and the network fetch job;
* ``operators`` — DataFrame operators: current pages, extraction, the course-catalog
  pipeline, crawl, link-graph, history and catalog reports;
* ``plans``     — ready-made jobs ``(spark, data_dir) -> DataFrame`` and catalog table
  writes;
* ``streaming`` — Structured Streaming jobs and their idempotent keyed sinks.
"""
