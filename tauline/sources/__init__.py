"""Readers and writers: zip archives, CSV, text logs, versioned folders and the model store."""
