"""Reading and writing: Parquet tables, delimited text, catalog tables, JDBC and stores."""
