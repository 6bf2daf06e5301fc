"""Readers and writers: the export, the topic, batch files, models and label files."""
