"""End-to-end jobs. Each takes a Spark session and the input table directory, and returns a DataFrame.

Jobs that write also take an ``output_dir`` and return the output as read back from it. When rerun on the
same directory, a streaming job resumes and a batch job publishes a new version. If ``output_dir`` is
omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
