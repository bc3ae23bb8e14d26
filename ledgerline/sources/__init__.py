"""Readers and writers: project tables, daily CSV folders and the layer sinks."""
