"""Column expressions shared by the cleaning jobs and reports. All run in the JVM, without Python UDFs."""
