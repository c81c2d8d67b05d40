"""Column expressions for paths, JSON, EXIF tags, service responses, text and time. All of them run in the JVM."""
