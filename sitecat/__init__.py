"""sitecat: Spark jobs for a curated heritage-site catalogue.

The catalogue holds approved sites ("assets") with polygon footprints, dated
relations between them ("links"), per-user drafts that go through review, audit
trails and users with assigned ID ranges.  Every operator takes and returns
DataFrames and works on whole tables: all searches, all users, all change
requests of a log in one job.
"""

__version__ = "0.1.0"
