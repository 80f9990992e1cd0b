"""End-to-end jobs and reports. Every public job has the form ``job(spark, folder)``
over a folder of ``<table>.parquet`` files and returns a DataFrame."""
