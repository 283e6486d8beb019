"""Data sources and sinks: table schemas, data exchange files and the versioned output directory."""
