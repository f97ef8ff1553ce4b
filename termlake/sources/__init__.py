"""Data sources and sinks: the live service, landing directories, the store and its backups."""
