"""Named jobs over the raw tables.  Each job takes ``(spark, data_dir)``, reads the raw tables
it needs from ``data_dir`` and returns a DataFrame (reading back what it wrote, where it
writes).  Written folders go under the session's shared work folder."""
