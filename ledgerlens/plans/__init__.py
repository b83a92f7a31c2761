"""End-to-end jobs.  Each takes ``(spark, data_dir)``, reads the input tables from
``data_dir`` and returns a DataFrame; jobs that produce files write them below the
session's shared checkpoint folder."""
