"""Readers and writers: landing files (CSV, workbooks), snapshots, catalog tables, exports, JDBC."""
