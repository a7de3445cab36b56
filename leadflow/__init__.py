"""leadflow: social-engagement lead pipelines as Spark DataFrame jobs.

The package turns scraped post engagements into deduplicated contact,
company and post tables, loads only unseen rows into a warehouse (in batch or
with Structured Streaming), finds the leads a CRM does not hold yet, enriches
CRM contacts with organization facts by email domain and shapes create and
update records for delivery.

Layout:
    functions/  column expressions (text rules, payload shaping)
    sources/    table readers, the export and sheet readers, the warehouse
    sinks/      appends and outbound delivery
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs and reports, each a function of (spark, data_dir)
    streaming/  incremental jobs over exports as they land
"""

__version__ = "0.1.0"
