"""The jobs.

Each module holds pure ``DataFrame -> DataFrame`` transforms and, at its end,
one function per job that takes ``(spark, data_dir)``, reads the tables it
needs from the data folder and returns the job's result.
"""
