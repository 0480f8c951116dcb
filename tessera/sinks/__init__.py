"""Writers: files, partitioned and fixed-count output, CSV staging into tables, JDBC."""
