"""Jobs: each reads raw extracts from a source folder, runs operators and publishes results.

Every job takes ``(spark, source_dir)`` and returns a DataFrame. Tables a job
writes go under :func:`wardline.session.output_path`.
"""
