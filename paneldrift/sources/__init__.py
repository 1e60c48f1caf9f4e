"""Typed table readers, load-log reduction, wide/long reshaping and sinks."""
