"""Ready-made jobs for a platform with plant, shop, restaurant and taxi data.

Each job is a function of a session and a data folder that holds one ``NAME.parquet`` per table,
and returns its report as a DataFrame. A job that writes takes an optional `Workspace`; without one
it gets a new folder on shared storage. Rule files, data contracts and run configurations are in
``resources``. Where a job's result can be stated in SQL, ``JOB_NAME.sql`` beside it does so for DuckDB.
"""
