"""Ready-made jobs over a folder of input tables.

Each job takes ``(spark, folder)``, where the folder holds the platform's
raw inputs as ``<name>.parquet`` (topic exports, source snapshots, samples,
documentation files, questions, replies and SQL requests), and returns the
job's result as a DataFrame. Jobs that publish tables write them below the
cluster's shared checkpoint folder and return what they wrote, read back.
"""
