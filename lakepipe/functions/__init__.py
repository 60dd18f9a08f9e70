"""Column functions for strings, timestamps, paths and JSON values. All run natively in the JVM."""
