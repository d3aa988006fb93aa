"""Writers: files, partitioned lakes, bucketed tables and table loads."""
