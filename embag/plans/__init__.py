"""End-to-end jobs. Each job is a function ``(spark, data_dir)`` that reads the named
tables of ``data_dir`` and returns its result as a DataFrame; jobs that publish files
write them under the session's shared checkpoint folder."""
