"""Column expressions for the business rules shared by all jobs. All run natively in the JVM."""
