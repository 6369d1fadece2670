"""Column expressions for ballots, addresses and coordinates. All run in the JVM, without Python UDFs."""
