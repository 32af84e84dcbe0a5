"""Table readers with fixed schemas, PNG encoding and file and table writers."""
