"""Hospital-operations analytics on Spark.

Audits and cleans appointment, patient, provider and administrative-task
extracts, rolls them up into department scorecards and strain rankings,
produces descriptive reports, trains Spark MLlib models and scores
departments, all as composable DataFrame functions.
"""

__version__ = "0.1.0"
