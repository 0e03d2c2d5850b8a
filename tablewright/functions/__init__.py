"""Column expressions. All are stateless and run in the JVM, so they also work on streaming DataFrames."""
