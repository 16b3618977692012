"""End-to-end jobs. Each public function takes ``(spark, tables_dir)``,
reads the stored tables under ``tables_dir`` and returns its result table.
Jobs with a sink write under the session's shared folder and return what
was written, read back."""
