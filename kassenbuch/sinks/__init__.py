"""Writers: one named CSV file, and table folders."""
