"""Column expressions for data cleaning and naming rules. All run natively in the JVM."""
