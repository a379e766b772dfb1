"""End-to-end jobs and reports.

Every public function here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<name>.parquet``) and returns a DataFrame.  Jobs that write text files put
their output in a fresh folder under the session's shared folder and return the written
result read back.  Several modules also carry SQL constants stating the same result in
plain SQL over the raw tables, used to check the Spark plans.
"""
