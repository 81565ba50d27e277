"""Declared schemas, table readers, stream sources and the shared work folder."""
