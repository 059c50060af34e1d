"""Load workbooks and source files into tables, and merge subsequent batches."""
