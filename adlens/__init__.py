"""adlens: advertising-log analytics and audience profiling on Apache Spark.

The library turns raw ad logs into typed Parquet, reports the request funnel
and spend by region, app, device and channel, tags users by ad slot, channel,
app, device, keyword, region and business area, merges device identifiers into
one person with connected components, and summarises points of interest from
stored reverse-geocoding responses.

Every job is a DataFrame plan built from Spark's own expressions so that
Catalyst prunes columns, pushes filters to the Parquet scan and keeps the work
inside whole-stage code generation.

Layout:

* ``functions`` -- column expressions (blank tests, number parsing, geohash,
  device identifiers, per-event measures and tags).
* ``sources``   -- readers for the ad log text, the event table, the app
  dictionary, stop words, the geo-cell cache, geocode responses and the
  profile store.
* ``operators`` -- DataFrame-to-DataFrame operators (reports, tag profiles,
  connected components, identity resolution, places, data quality).
* ``sinks``     -- writers (Parquet, partitioned JSON, report text, JDBC,
  profile store upsert, geo-cell cache).
* ``plans``     -- named jobs that read tables from a folder and compose the
  operators; each takes ``(spark, data_dir)`` plus optional parameters.
* ``streaming`` -- Structured Streaming versions of the region report and the
  user profiles.
"""

__version__ = "0.1.0"
