"""Data sources and sinks: topics, stored tables, manifests and the catalog."""
