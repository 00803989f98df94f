"""Runnable jobs.  Each function takes ``(spark, data_dir)``, reads the
travel tables of that folder and returns the job's result DataFrame."""
