"""Column expressions for InChIs, feed paths and tab-separated text. All run inside the JVM."""
