"""Table schemas, readers and writers: archive, frames, bus records, sinks."""
