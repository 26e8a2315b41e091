"""End-to-end jobs.  Each public function takes ``(spark, data_dir)``, reads the input tables
under ``data_dir`` and returns a DataFrame (after writing any tables the job maintains)."""
